"""Functions for Python workers must load where the package isn't installed."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from bursar.plans.tree import  log


def load_elsewhere(function, tmp_path) -> None:
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    code = "import pickle, sys; pickle.loads(sys.stdin.buffer.read()); assert not any(m.startswith('bursar') for m in sys.modules)"
    subprocess.run([sys.executable, "-c", code], input=cloudpickle.dumps(function), cwd=tmp_path, env=env, check=True)


@pytest.mark.parametrize("function", [ log._carry_out_part])
def test_functions_load_without_the_package(function, tmp_path):
    load_elsewhere(function, tmp_path)
