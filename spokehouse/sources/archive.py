"""List and restore the files stored in a landing folder's line archive."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.session import run_concurrently
from spokehouse.sources.folders import Location
from spokehouse.sources.landing import Landing, with_file_metadata, escape_path

LINES_PER_PART = 1_000_000


def build_inventory(archive: DataFrame, loaded_paths: DataFrame) -> DataFrame:
    """Return one row per archived file, with its uncompressed size and whether it is in ``loaded_paths``."""
    files_df = archive.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text") + 1).alias("content_bytes"),
        F.max("landed_at").alias("modified_at"),
    )
    loaded_df = (
        loaded_paths.toDF("file_path").distinct().withColumn("is_loaded", F.lit(True))
    )
    return with_file_metadata(
        files_df.join(loaded_df, "file_path", "left").fillna({"is_loaded": False})
    )


@dataclass(frozen=True)
class StagedUpload:
    """A fully written file in a hidden staging folder, ready to be moved into the landing folder."""

    staged: Location
    pieces: list[int]
    target: Location

    def land(self) -> None:
        """Atomically move the file, or a folder of its part files, to the target path."""
        partition_dirs = [self.staged / f"piece={piece}" for piece in self.pieces]
        part_files = [
            folder / name for folder in partition_dirs for name in folder.names()
        ]
        if len(part_files) == 1:
            part_files[0].move_to(self.target)
            return
        combined_dir = self.staged / "whole"
        extension = ".gz" if self.target.uri.endswith(".gz") else ""
        for index, part_file in enumerate(part_files):
            part_file.move_to(combined_dir / f"part-{index:08d}{extension}")
        combined_dir.move_to(self.target)


def _write_part_files(lines: DataFrame, folder: Location, codec: str) -> None:
    partition_cols = ["file", "piece"]
    filtered_df = lines.filter(F.col("codec") == codec)
    sorted_df = filtered_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_number"
    )
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(folder.uri, compression=codec)


@contextmanager
def staged_uploads(
    archive: DataFrame, landing: Landing, lines_per_piece: int = LINES_PER_PART
) -> Iterator[list[StagedUpload]]:
    """Write the archived files to a hidden staging folder and yield them in their original arrival order.

    A file longer than ``lines_per_piece`` lines becomes a folder of part files of at most that many lines,
    so that its write can be split across tasks. Only file metadata is collected to the driver.
    """
    lines = archive.withColumns(
        {
            "file": F.sha1("file_path"),
            "piece": F.floor((F.col("line_number") - 1) / lines_per_piece),
            "codec": F.when(F.col("file_path").endswith(".gz"), "gzip").otherwise(
                "none"
            ),
        }
    )
    manifest_df = lines.groupBy("file_path", "file", "codec").agg(
        F.sort_array(F.collect_set("piece")).alias("pieces"),
        F.max("landed_at").alias("landed_at"),
    )
    with landing.folder.work_folder("_upload") as staging_dir:
        write_actions = [
            partial(_write_part_files, lines, staging_dir / codec, codec)
            for codec in ("gzip", "none")
        ]
        manifest_rows, *_ = run_concurrently(
            landing.spark, [manifest_df.collect, *write_actions]
        )
        yield [
            StagedUpload(
                staging_dir / f"{codec}/file={path_hash}",
                pieces,
                landing.folder / escape_path(path),
            )
            for path, path_hash, codec, pieces, _ in sorted(
                manifest_rows, key=lambda row: (row.landed_at, row.file_path)
            )
        ]


def restore_archive(
    archive: DataFrame, landing: Landing, lines_per_piece: int = LINES_PER_PART
) -> Landing:
    """Restore all archived files to the landing folder, gzip-compressing those with a ``.gz`` extension."""
    with staged_uploads(archive, landing, lines_per_piece) as uploads:
        run_concurrently(landing.spark, [upload.land for upload in uploads])
    return landing
