from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from tests.comparing import rows
