"""Where the exports live inside a data folder.

A data folder holds one Parquet table (a file or a folder of files) per
export.  Callers pass the folder; nothing here names a fixed location.
"""

from __future__ import annotations

import os

TRAIN_RATINGS = "train_ratings"
VAL_RATINGS = "val_ratings"
BUSINESS_PROFILES = "business_profiles"
USER_PROFILES = "user_profiles"


def table_path(data_dir: str, name: str) -> str:
    """Path of export ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
