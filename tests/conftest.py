import gzip
import json
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("checkpoints"))
    session = (SparkSession.builder.master("local[4]")
               .config("spark.checkpoint.dir", folder)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def event(id_, type_, created_at="2024-12-16T10:00:00Z", actor=(1, "user1"),
          repo=(5, "org1/repo5"), org=(1, "org1"), payload=None, **extra):
    """One archive line as JSON text.  All values are made up for the tests."""
    obj = {"id": id_, "type": type_,
           "actor": {"id": actor[0], "login": actor[1]},
           "repo": {"id": repo[0], "name": repo[1]},
           "payload": payload or {}, "public": True}
    if created_at is not None:
        obj["created_at"] = created_at
    if org is None:
        obj["org"] = None
    elif org != "absent":
        obj["org"] = {"id": org[0], "login": org[1]}
    obj.update(extra)
    return json.dumps(obj, ensure_ascii=False)


def lines_frame(spark, rows):
    """(source_file, value) rows as a DataFrame."""
    return spark.createDataFrame(rows, "source_file string, value string")


def write_archive(root, rows):
    """Write (source_file, line) rows as gzip files below ``root``."""
    files = {}
    for source, line in rows:
        files.setdefault(source, []).append(line)
    for source, lines in files.items():
        path = os.path.join(root, source)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
