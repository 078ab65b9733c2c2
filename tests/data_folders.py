"""Where the test tables lie."""

import os
from pathlib import Path


def data_root() -> Path:
    """The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``."""
    return Path(os.environ["TEST_DATA_DIR"])
