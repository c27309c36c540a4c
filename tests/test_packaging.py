"""Tests that the package is required only on the driver, not on executors."""

import os
import subprocess
import sys
from pathlib import Path

import riskloom

JOB_SCRIPT = """
import sys

sys.path.append(sys.argv[1])

from riskloom.learners.forest import RandomForest
from riskloom.learners.out_of_bag import out_of_bag
from riskloom.session import session_builder

settings = {"spark.sql.shuffle.partitions": 2, "spark.checkpoint.dir": sys.argv[2]}
spark = session_builder().master("local[2]").config(map=settings).getOrCreate()
rows = spark.range(40).selectExpr("id row_key", "int(id % 2) label", "array(double(id)) features")
print(len(out_of_bag(rows, RandomForest(trees=1), max_branch_rows=20).collect()))
"""


def test_tree_training_does_not_require_package_on_executors(tmp_path):
    command = [
        sys.executable,
        "-c",
        JOB_SCRIPT,
        Path(riskloom.__file__).parents[1],
        tmp_path,
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    stdout = subprocess.check_output(
        command, cwd=tmp_path, env=environment, timeout=300
    )
    assert stdout.split()[-1] == b"40"
