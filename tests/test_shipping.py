"""Code that runs inside tasks must work on executors that don't have the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from formbook.models.newton import LossTerms

STANDALONE_UNPICKLE_SCRIPT = """
import pickle, sys
import numpy as np

sys.modules["formbook"] = None
terms = pickle.load(sys.stdin.buffer)
print(terms.unpacked(np.full(1 + 17 + 17 * 17, 3.0)).packed()[:1])
"""


def test_task_code_is_pickled_by_value():
    command = [sys.executable, "-c", STANDALONE_UNPICKLE_SCRIPT]
    result = subprocess.run(
        command, input=cloudpickle.dumps(LossTerms), capture_output=True, timeout=60
    )
    assert result.stdout.strip() == b"[3.]", result.stderr
