"""Statistics on current texts, updated from the download log. Each text is tokenized only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from quillstat.incremental.store import IncrementalStore
from quillstat.operators import downloads, frequency
from quillstat.operators.joins import repartition_for_fan_out, lookup_join
from quillstat.operators.tokenizer import Tokenizer
from quillstat.sources.outputs import KeyedTable, Output, Version
from quillstat.sources.scratch import stage

DOWNLOAD_COLUMNS = ["text_url", "download_id", "fetched_at"]
DOWNLOAD_SCHEMA = "text_url STRING, download_id BIGINT, fetched_at TIMESTAMP"
TEXT_WORDS_SCHEMA = "download_id BIGINT, words STRING, count BIGINT"
WORD_COUNTS_SCHEMA = "words STRING, count BIGINT, n_texts BIGINT"


def _get_newer_downloads(
    batch: DataFrame, table: KeyedTable, *extra_columns: str
) -> DataFrame:
    """Return the batch's latest download per URL, unless the stored one is at least as recent.

    The ``replaced`` struct holds the id and ``extra_columns`` of the superseded download, if any.
    """
    incoming = stage(downloads.get_latest_downloads(batch))
    replaced = struct("download_id", *extra_columns).alias("replaced")
    existing = table.read(near=incoming)
    existing = existing.select(
        "text_url", downloads.recency_key().alias("known"), replaced
    )
    is_newer = col("known").isNull() | (downloads.recency_key() > col("known"))
    return (
        incoming.join(existing, "text_url", "left")
        .filter(is_newer)
        .select(*DOWNLOAD_COLUMNS, "replaced")
    )


def _extract_passages(batch: DataFrame, download_keys: DataFrame) -> DataFrame:
    passages = downloads.split_into_passages(
        downloads.get_texts_for_downloads(batch, download_keys)
    )
    return repartition_for_fan_out(passages, "download_id", "passage_no")


class ProfileStore(IncrementalStore):
    """Stores the profile of each URL's current text."""

    identity = (*DOWNLOAD_COLUMNS, "http_status")

    def __init__(self, output: Output, tokenizer: Tokenizer) -> None:
        super().__init__(output)
        self.tokenizer = tokenizer
        schema = f"{DOWNLOAD_SCHEMA}, {frequency.PROFILE_SCHEMA}"
        self.table = KeyedTable(output, "profiles", schema, ["text_url"])

    def read(self) -> DataFrame:
        """Return each URL's current download with its profile."""
        return self.table.read()

    def _apply(self, version: Version, batch: DataFrame) -> None:
        updates = version.write("replacements", _get_newer_downloads(batch, self.table))
        passages = _extract_passages(batch, updates)
        self.table.upsert(
            version,
            frequency.profile_passages(passages, DOWNLOAD_COLUMNS, self.tokenizer),
        )


class WordCountStore(IncrementalStore):
    """Stores word counts aggregated over all current texts.

    Per-text counts are also stored, so a replaced text can be retracted even if its download is no
    longer in the log. Each text records the version that holds its counts, so a batch reads only
    the versions of the texts it replaces.
    """

    identity = (*DOWNLOAD_COLUMNS, "http_status")

    def __init__(self, output: Output, tokenizer: Tokenizer) -> None:
        super().__init__(output)
        self.tokenizer = tokenizer
        self.texts = KeyedTable(
            output, "texts", f"{DOWNLOAD_SCHEMA}, version STRING", ["text_url"]
        )
        self.counts = KeyedTable(output, "word_counts", WORD_COUNTS_SCHEMA, ["words"])

    def read(self) -> DataFrame:
        """Return each word with its total ``count`` and document frequency, ``n_texts``."""
        return self.counts.read()

    def _apply(self, version: Version, batch: DataFrame) -> None:
        updates = version.write(
            "replacements", _get_newer_downloads(batch, self.texts, "version")
        )
        self.texts.upsert(
            version,
            updates.select(*DOWNLOAD_COLUMNS, lit(version.name).alias("version")),
        )

        words = self.tokenizer.words(_extract_passages(batch, updates), ["download_id"])
        added_counts = version.append(
            "text_words", frequency.word_counts(words, ["download_id"])
        )
        replaced = updates.select("replaced.*").dropna()
        prior_versions = [
            row.version for row in replaced.select("version").distinct().collect()
        ]
        prior_counts = self.output.read_appended(
            "text_words", TEXT_WORDS_SCHEMA, prior_versions
        )
        retracted_counts = lookup_join(
            prior_counts, replaced, "download_id", "left_semi"
        )
        deltas = stage(
            added_counts.withColumn("sign", lit(1))
            .unionByName(retracted_counts.withColumn("sign", lit(-1)))
            .groupBy("words")
            .agg(
                F.sum(col("sign") * col("count")).alias("more_uses"),
                F.sum("sign").alias("more_texts"),
            )
        )
        updated_counts = deltas.join(
            self.counts.read(near=deltas), "words", "left"
        ).select(
            "words",
            (zeroifnull("count") + col("more_uses")).alias("count"),
            (zeroifnull("n_texts") + col("more_texts")).alias("n_texts"),
        )
        self.counts.upsert(version, updated_counts, deleted=col("count") == 0)
