"""Default notice templates for license scanning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names and standard wording of widely used public licenses, keyed by SPDX identifier or license family.
_NOTICES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "All-Rights-Reserved": ["All rights reserved."],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "GPL": [
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation"
    ],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "ISC": [
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "LGPL": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "MIT": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

# Creative Commons license terms, their combinations and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]


def common_notices(spark: SparkSession) -> DataFrame:
    """Return the default notice templates as a DataFrame with `license` and `text` columns."""
    notices = [
        (license_id, text) for license_id, texts in _NOTICES.items() for text in texts
    ]
    for terms in _CC_LICENSES:
        full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in _CC_VERSIONS:
            variants = (
                f"CC {terms} {version}",
                f"Creative Commons {full_name} {version}",
            )
            notices += [(f"CC-{terms}-{version}", text) for text in variants]
    rows = F.arrays_zip(*(F.lit(list(column)) for column in zip(*notices, strict=True)))
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("license", "text")
    )
