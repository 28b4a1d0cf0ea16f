"""Path resolution for public tokenizer files."""

import os


def resolve_vocabulary_path(name: str) -> str:
    """Resolve a bare file name against `TOKENIZER_DIR`, and return any other path unchanged.

    The file is read on the driver; executors do not need it.
    """
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
