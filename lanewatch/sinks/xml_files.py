"""Write each pull to its own XML file, with the pull timestamp in the file name."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from lanewatch.filesystem import HadoopDirectory
from lanewatch.functions.file_names import format_pull_file_name


def write_xml_files(pulls_df: DataFrame, output_dir: str) -> int:
    """Write each non-null payload to ``<output_dir>/<pull_id>-rss-<time>.xml``; return the count.

    Spark's writers choose their own file names, so tasks write these files directly. Each file is
    moved into place once complete, and task retries are idempotent. ``output_dir`` is a mounted
    path or a URI that Arrow supports (``file``, ``hdfs``, ``s3``, ``gs``, ``abfss``).
    """
    uri = re.sub(
        r"\As3a:", "s3:", HadoopDirectory(pulls_df.sparkSession, output_dir).uri()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files_df = pulls_df.filter(col("payload").isNotNull()).select(
        concat_ws("-", "pull_id", format_pull_file_name("snapshot_ts")).alias("name"),
        col("payload").cast("binary").alias("content"),
    )
    return files_df.mapInArrow(write_partition, "name string").count()
