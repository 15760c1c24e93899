"""Tests for feedback line parsing, text file jobs and the CLI."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearshelf import fit
from nearshelf.cli import main
from nearshelf.functions.text import format_weight
from tests.support.frames import as_tuples, make_df
from tests.support.odd_tables import HIGHEST_ID, LOWEST_ID

ROWS = [
    (1, 10, 1.0),
    (1, 20, 2.0),
    (2, 10, 2.0),
    (2, 30, 2.0),
    (3, 20, 1.0),
    (3, 30, 1.0),
]

VALID_LINES = {
    "1 2 3": (1, 2, 3.0),
    "+01 -002 -.5 and more": (1, -2, -0.5),
    "1 2 5. ": (1, 2, 5.0),
    "1 2 1E-1": (1, 2, float(np.float32(0.1))),
    "1 2 1e-60": (1, 2, 0.0),
    f"{'0' * 40}7 2 3": (7, 2, 3.0),
    f"{LOWEST_ID} {HIGHEST_ID} 3.4028235e38": (
        LOWEST_ID,
        HIGHEST_ID,
        float(np.finfo("f4").max),
    ),
}

# Synthetic, deliberately malformed lines.
MALFORMED_LINES = {
    "short": [None, "", " ", "1 2", "1\t2\t3", "1,2,3"],
    "bad_id": [
        "  ",
        " 1 2 3",
        "1  2 3",
        "1.0 2 3",
        "1 \t2 3",
        "١ 2 3",
        f"1 {HIGHEST_ID + 1} x",
    ],
    "bad_score": [
        "1 2 ",
        "1 2 .",
        "1 2 NaN",
        "1 2 1e39",
        "1 2 2f",
        "1 2 0x1p1",
        "1 2 3 ",
    ],
}


@pytest.fixture
def source(tmp_path):
    """Create a directory with one clean feedback file and one that starts with a header."""
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    lines = [" ".join(map(str, row)) for row in ROWS]
    (input_dir / "clean.txt").write_text("\r\n".join(lines[:3]))
    (input_dir / "headed.txt").write_text(
        "\n".join(["user item score", *lines[3:]]) + "\n"
    )
    return str(input_dir)


def relativize_file_names(df, base_dir):
    """Make each ``file_name`` relative to ``base_dir``."""
    return df.withColumn(
        "file_name", F.substring_index("file_name", f"{base_dir}/", -1)
    )


def test_formats_weights_with_six_decimals(spark):
    cases = {
        6 / 7: "0.857143",
        0.0000005: "0.000001",
        0.1234564999: "0.123457",
        -2.0000005: "-2.000001",
        -0.0000004: "0.000000",
        1e30: f"1{'0' * 30}.000000",
    }
    weights = make_df(spark, [(x,) for x in cases], "x double")
    assert dict(as_tuples(weights.select("x", format_weight(F.col("x"))))) == cases
