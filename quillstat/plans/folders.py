"""Jobs that read a directory of plain text files instead of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from quillstat.library import Library
from quillstat.operators import audit, frequency, report
from quillstat.operators.tokenizer import Tokenizer
from quillstat.sources.corpus_files import read_text_files
from quillstat.sources.outputs import Output
from quillstat.sources.scratch import released, stage

CORPUS_KEY = ["corpus"]


def text_folder_report(
    spark: SparkSession,
    text_dir: str,
    output_dir: str | None = None,
    *,
    stop_words_dir: str | None = None,
) -> DataFrame:
    """Build the full report and run range checks for each UTF-8 text file in a directory.

    Writes ``report``, which also has each file's path in ``corpus``, and ``failing_files``. Uses
    the ``stop_words`` table in ``stop_words_dir`` if set, otherwise the built-in stop word list.
    """
    tokenizer = (
        Library(spark, stop_words_dir).tokenizer if stop_words_dir else Tokenizer()
    )
    with released(spark), Output(spark, output_dir).commit() as version:
        lines = stage(read_text_files(spark, text_dir))
        words = tokenizer.words(lines, CORPUS_KEY, keep_empty=True)
        counts = stage(frequency.word_counts(words, CORPUS_KEY))
        checks = stage(audit.check_ranges(lines, CORPUS_KEY, tokenizer))
        version.write("failing_files", checks.filter(~col("passed")))

        metrics = report.build_report_lines(
            counts.dropna(), frequency.compute_profiles(counts, CORPUS_KEY), CORPUS_KEY
        )
        full_report = metrics.unionByName(
            report.build_check_lines(checks, CORPUS_KEY), allowMissingColumns=True
        )
        file_name = substring_index("corpus", "/", -1).alias("file_name")
        return version.write("report", full_report.select(file_name, "*")).drop(
            "corpus"
        )
