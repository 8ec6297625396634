"""The corpus jobs must run on executors that don't have the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from formbook.cli import jobs_in
from formbook.llm import jobs

DRIVER_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec

repository, data_dir = sys.argv[1:]
sys.path.append(repository)

import corpus_pipeline
from formbook.cli import jobs_in
from formbook.llm import jobs
from formbook.session import build_session

local = {"spark.master": "local[4]", "spark.sql.shuffle.partitions": "2", "spark.driver.memory": "2g"}
spark = build_session(local | {"spark.checkpoint.dir": f"{data_dir}/shared", "spark.log.level": "ERROR"})
assert spark.sparkContext.parallelize(["formbook"], 1).map(find_spec).collect() == [None]


def run(job):
    assert len(job(spark.newSession(), data_dir).toArrow())
    return job.__name__


with ThreadPoolExecutor(4) as pool:
    print(*pool.map(run, [corpus_pipeline.run, *jobs_in(jobs).values()]))
"""


def test_all_jobs_run_when_package_is_only_importable_on_driver(sample_dir, tmp_path):
    for table in ("documents", "benchmark", "pages", "conversations"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table}.parquet")[:8],
            tmp_path / f"{table}.parquet",
        )
    pq.write_table(
        pa.table({"doc_id": [0], "quality": [1], "toxic": [0]}),
        tmp_path / "labels.parquet",
    )
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        str(Path(corpus_pipeline.__file__).parent),
        str(tmp_path),
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert (
        " ".join(["run", *jobs_in(jobs)]) in result.stdout.splitlines()
    ), result.stderr[-5000:]
