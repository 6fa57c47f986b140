"""A Parquet table that keeps the latest version of every key as batches are upserted into it.

A manifest lists the files that make up the table. A merge looks up the batch's keys in them and
writes only inserted or updated rows, plus delete files listing the stored versions they supersede.
Deletes are applied at read time (merge-on-read), and a file is compacted once most of its rows are
superseded, so write volume scales with batch size regardless of key distribution. A merge commits
atomically when its manifest is written. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from tamis.operators.lookup import with_bloom_filter_flag
from tamis.operators.partitioning import HighCardinalityGrouping
from tamis.sources.files import (
    child,
    list_complete_subfolders,
    list_data_files,
    read_json,
    write_json,
)
from tamis.sources.tables import create_small_dataframe

# Once more than MAX_SMALL_FILES files are below SMALL_FILE_BYTES, the next merge compacts them.
MAX_SMALL_FILES, SMALL_FILE_BYTES = 32, 4 * 2**20

# A merge also compacts files in which more than this fraction of the rows is superseded.
MAX_SUPERSEDED_SHARE = 0.5

# Minimum rows per merge task, and hence per output file, when enough rows are available.
ROWS_PER_FILE = 400_000

_MANIFEST = "_manifest.json"
_SUPERSEDED = "superseded"


def _basename(file: str) -> str:
    return file.rpartition("/")[2]


def _count_superseded_rows(deletes: Iterable[dict]) -> Counter[str]:
    """Count the superseded rows per data file across the given delete entries."""
    return sum((Counter(entry["rows"]) for entry in deletes), Counter())


class UpsertTable:
    """A keyed table in ``folder``. A key's latest version is the greatest by ``preference``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        preference: Sequence[Column],
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self._schema = f"{schema}, _replaces string"
        self._preference = preference
        merges = reversed(list_complete_subfolders(spark, folder))
        manifests = (
            read_json(spark, child(folder, merge, _MANIFEST)) for merge in merges
        )
        empty_manifest = {"files": {}, "rows": {}, "superseded": [], "history": []}
        self._manifest = empty_manifest | next(filter(None, manifests), {})

    @property
    def batches(self) -> list[str]:
        """The names of the batches merged so far, in order."""
        return [name for name, *_ in self._manifest["history"]]

    @property
    def files(self) -> list[str]:
        """The active Parquet files, relative to the folder. The owner may delete all others."""
        delete_files = (
            file for entry in self._manifest["superseded"] for file in entry["files"]
        )
        return [*self._manifest["files"], *delete_files]

    def _read(self, files: Iterable[str]) -> DataFrame:
        """Read all row versions, each with its source ``_file`` and the file it ``_replaces``."""
        if paths := [child(self.folder, file) for file in sorted(files)]:
            df = self.spark.read.schema(self._schema).parquet(*paths)
            return df.withColumn("_file", col("_metadata.file_name"))
        return create_small_dataframe(self.spark, [], f"{self._schema}, _file string")

    def _latest(self, files: Collection[str]) -> DataFrame:
        """Read the files without superseded rows. Only Bloom filter matches are shuffled."""
        df = self._read(files)
        deletes = [
            entry
            for entry in self._manifest["superseded"]
            if entry["rows"].keys() & files
        ]
        if not deletes:
            return df
        deletes_df = self._read(file for entry in deletes for file in entry["files"])
        tombstones = deletes_df.select(self.key, "_replaces").toDF(
            "_gone", "_gone_from"
        )
        n_superseded = _count_superseded_rows(deletes).total()
        flagged = with_bloom_filter_flag(
            df, self.key, tombstones.select("_gone"), n_superseded, "_suspect"
        )
        is_superseded = equal_null(self.key, "_gone") & expr("_file = _gone_from")
        live_matches = flagged.filter("_suspect").join(
            tombstones.hint("merge"), is_superseded, "anti"
        )
        return flagged.filter("NOT _suspect").union(live_matches).drop("_suspect")

    def _files_to_rewrite(self) -> set[str]:
        sizes = self._manifest["files"]
        row_counts = self._manifest["rows"]
        superseded = _count_superseded_rows(self._manifest["superseded"])
        stale_files = {
            file
            for file, n in row_counts.items()
            if superseded[file] > MAX_SUPERSEDED_SHARE * n
        }
        small_files = {file for file, size in sizes.items() if size < SMALL_FILE_BYTES}
        return (
            stale_files | small_files
            if len(small_files) > MAX_SMALL_FILES
            else stale_files
        )

    def _winners(self, batch_df: DataFrame, rewritten_files: set[str]) -> DataFrame:
        """Return the rows to write: the latest versions that are in the batch or rewritten files.

        Superseded versions in the other files need no filtering, since they never rank first.
        """
        key, file = col(self.key), col("_file")
        n_rows, min_key, max_key = batch_df.select(
            count("*"), F.min(key), F.max(key)
        ).first()
        candidates = batch_df.unionByName(
            self._latest(rewritten_files), allowMissingColumns=True
        )
        candidates = candidates.withColumn("_stays", lit(False))
        if retained_files := self._manifest["files"].keys() - rewritten_files:
            in_range = self._read(retained_files).filter(
                key.between(min_key, max_key) | key.isNull()
            )
            batch_keys = batch_df.select(key)
            existing = with_bloom_filter_flag(
                in_range, self.key, batch_keys, n_rows, "_stays"
            )
            candidates = candidates.unionByName(existing.filter("_stays"))
        n_rewritten = sum(
            self._manifest["rows"].get(path, 0) for path in rewritten_files
        )
        grouping = HighCardinalityGrouping.fit(
            batch_df,
            [self.key],
            n_rows,
            max(1, (n_rows + n_rewritten) // ROWS_PER_FILE),
        )
        value_columns = batch_df.drop(self.key).columns
        is_stored = file.isNotNull()
        latest = grouping.summarise(
            candidates,
            row=max_by(
                struct(*value_columns, file, "_stays"),
                struct(*self._preference, is_stored),
            ),
            rival=max_by(file, when(is_stored, struct(*self._preference))),
        )
        replaced_file = when(isnull("row._file"), col("rival")).alias("_replaces")
        return (
            latest.select(key, "row.*", replaced_file)
            .filter("NOT _stays")
            .drop("_stays")
        )

    def _with_written(self, subfolder: str, rewritten_files: set[str]) -> dict:
        """Write delete files for the versions a merge supersedes; return the updated manifest."""
        folder = child(self.folder, subfolder)
        new_files = {
            child(subfolder, file.name): file.size
            for file in list_data_files(self.spark, folder)
        }
        sizes = self._manifest["files"] | new_files
        written_df = self._read(new_files)
        paths = {_basename(file): file for file in sizes}
        file_refs = written_df.select(posexplode(array("_file", "_replaces"))).dropna()
        added, replaced = dict.fromkeys(new_files, 0), {}
        for is_replaced, name, n in file_refs.groupBy("pos", "col").count().collect():
            (replaced if is_replaced else added)[paths[name]] = n

        row_counts = self._manifest["rows"] | added
        new_entry = {"files": [], "rows": replaced}
        deletes = [*self._manifest["superseded"], new_entry]
        superseded = _count_superseded_rows(deletes)
        live_files = {
            file
            for file in sizes.keys() - rewritten_files
            if superseded[file] != row_counts.get(file)
        }
        if replaced.keys() & live_files:
            deletes_path = child(folder, _SUPERSEDED)
            written_df.dropna(subset="_replaces").select(
                self.key, "_replaces"
            ).write.parquet(deletes_path)
            names = (file.name for file in list_data_files(self.spark, deletes_path))
            new_entry["files"] = [child(subfolder, _SUPERSEDED, name) for name in names]
        return self._manifest | {
            "files": {file: size for file, size in sizes.items() if file in live_files},
            "rows": {file: n for file, n in row_counts.items() if file in live_files},
            "superseded": [
                entry for entry in deletes if entry["rows"].keys() & live_files
            ],
        }

    def merge(self, name: str, batch_df: DataFrame) -> None:
        """Upsert a batch: insert new keys and replace older versions. Ties keep the stored row."""
        rewritten_files = self._files_to_rewrite()
        observation = Observation()
        subfolder = f"{len(self.batches) + 1:06d}"
        output_df = self._winners(batch_df, rewritten_files).observe(
            observation,
            count_if(isnull("_file") & isnull("_replaces")).alias("n_inserted"),
            count("_replaces").alias("n_replaced"),
        )
        folder = child(self.folder, subfolder)
        output_df.drop("_file").write.mode("overwrite").parquet(folder)

        manifest = self._manifest
        metrics = observation.get
        if any(metrics.values()):
            manifest = self._with_written(subfolder, rewritten_files)
        entry = (name, metrics["n_inserted"], metrics["n_replaced"])
        manifest = manifest | {"history": [*manifest["history"], entry]}
        write_json(self.spark, child(folder, _MANIFEST), manifest)
        self._manifest = manifest

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._manifest["files"].keys()).drop("_file", "_replaces")

    def history(self) -> DataFrame:
        """Return the number of rows inserted and replaced by each merge."""
        rows = [
            (merge_no, *entry)
            for merge_no, entry in enumerate(self._manifest["history"], 1)
        ]
        schema = "merge_no int, batch string, n_inserted bigint, n_replaced bigint"
        return create_small_dataframe(self.spark, rows, schema)
