"""Word statistics over text lines (``prose_files``: file_path, line_no, line).

Tokenising is a generator over each line (``explode``), and counting is a
hash aggregate with map-side combining, so frequent words are pre-counted in
every task.  Whole lines are processed, however long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import letter_words, nonword_split, whitespace_tokens
from tributary.session import output_dir, staged
from tributary.sources.files import write_lines
from tributary.tables import read_table


def prose_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prose_files", ["file_path", "line_no", "line"])


def word_count(lines: DataFrame, tokens) -> DataFrame:
    """Case-sensitive counts of the tokens of each line."""
    words = lines.select(F.explode(tokens).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split at every non-letter, drop empty pieces, count, and write
    ``word: n`` lines."""
    counts = staged(word_count(prose_lines(spark, tables_dir), letter_words("line")), "word_count")
    path = output_dir(spark, "word_count")
    write_lines(counts.select(F.format_string("%s: %d", "word", "n").alias("line")), path)
    return counts


def word_count_nonword_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split at runs of non-word characters, keeping the empty tokens that
    Java's splitting yields; write ``word,n`` lines."""
    counts = staged(word_count(prose_lines(spark, tables_dir), nonword_split("line")), "word_count_nonword_split")
    path = output_dir(spark, "word_count_nonword_split")
    write_lines(counts.select(F.format_string("%s,%d", "word", "n").alias("line")), path)
    return counts


def max_word_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest whitespace-token length (code points) and how many tokens have it.

    Each task reduces its tokens to (length, count) pairs per length, so only
    one small row per distinct length is shuffled.
    """
    tokens = prose_lines(spark, tables_dir).select(F.explode(whitespace_tokens("line")).alias("t"))
    per_length = tokens.groupBy(F.length("t").alias("len")).agg(F.count(F.lit(1)).alias("n"))
    best = per_length.agg(F.max_by(F.struct("len", "n"), "len").alias("_b"))
    return best.select(F.col("_b.len").cast("int").alias("max_length"), F.col("_b.n").cast("long").alias("n_tokens"))


def tokenize_prose_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per letter word of each line, with its position."""
    df = prose_lines(spark, tables_dir)
    out = df.select("file_path", "line_no", F.posexplode(letter_words("line")).alias("pos", "word"))
    return out.select("file_path", "line_no", F.col("pos").cast("int"), "word")


def words_by_first_letter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter words per first character."""
    words = prose_lines(spark, tables_dir).select(F.explode(letter_words("line")).alias("w"))
    first = F.substring("w", 1, 1)
    return words.groupBy(first.alias("first")).agg(F.count(F.lit(1)).alias("n"))


def characters_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and code points per file: a mergeable sum, independent of how
    rows are split among tasks."""
    df = prose_lines(spark, tables_dir)
    return df.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.length("line")).cast("long").alias("n_chars")
    )


def word_weights(lines: DataFrame) -> DataFrame:
    """How typical each word is of its file: its share of the file's words times the
    logarithm of how many times more files there are than files with the word.

    The text is read into words once; all other figures come from the counts per
    file and word.
    """
    words = lines.select("file_path", F.explode(letter_words("line")).alias("word"))
    counts = staged(words.groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("n")), "word_weights_per_file")
    per_file = counts.groupBy("file_path").agg(F.sum("n").alias("in_file"))
    per_word = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    files = lines.select("file_path").distinct().agg(F.count(F.lit(1)).alias("files"))
    rows = counts.join(per_file, "file_path").join(per_word, "word").crossJoin(F.broadcast(files))  # one row
    weight = F.col("n") / F.col("in_file") * F.log(F.col("files") / F.col("n_files"))
    return rows.select("file_path", "word", "n", "n_files", weight.alias("weight"))


def word_weights_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and word: occurrences, files with the word, and the word's weight in the file."""
    return word_weights(prose_lines(spark, tables_dir))


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

LETTER_WORD_COUNTS_CHECK_SQL = r"""
SELECT word, COUNT(*)::BIGINT AS n FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM prose_files)
GROUP BY word
"""

NONWORD_TOKEN_COUNTS_CHECK_SQL = r"""
SELECT word, COUNT(*)::BIGINT AS n FROM (
  SELECT unnest(CASE WHEN regexp_full_match(line, '[^A-Za-z0-9_]+') THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END) AS word
  FROM prose_files)
GROUP BY word
"""

LONGEST_TOKEN_CHECK_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS tok FROM prose_files)
SELECT MAX(length(tok))::INTEGER AS max_length,
       COUNT(*) FILTER (WHERE length(tok) = (SELECT MAX(length(tok)) FROM t))::BIGINT AS n_tokens
FROM t WHERE tok <> ''
"""

WORD_POSITIONS_CHECK_SQL = r"""
WITH w AS (SELECT file_path, line_no, regexp_extract_all(line, '\p{L}+') AS words FROM prose_files)
SELECT file_path, line_no, (i - 1)::INTEGER AS pos, words[i] AS word
FROM w, LATERAL (SELECT unnest(generate_series(1, len(words))) AS i)
"""

FIRST_LETTER_COUNTS_CHECK_SQL = r"""
SELECT substr(word, 1, 1) AS first, COUNT(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM prose_files) GROUP BY 1
"""

CHARACTERS_PER_FILE_CHECK_SQL = """
SELECT file_path, COUNT(*)::BIGINT AS n_lines, SUM(length(line))::BIGINT AS n_chars FROM prose_files GROUP BY file_path
"""

LONGEST_WORD_CHECK_SQL = r"""
SELECT tok AS word, length(tok)::INTEGER AS length
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS tok FROM prose_files)
WHERE tok <> '' ORDER BY length(tok) DESC, tok LIMIT 1
"""

WORD_WEIGHTS_CHECK_SQL = r"""
WITH w AS (SELECT file_path, unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM prose_files),
c AS (SELECT file_path, word, COUNT(*)::BIGINT AS n FROM w GROUP BY ALL)
SELECT file_path, word, n, COUNT(*) OVER (PARTITION BY word) AS n_files,
       n / SUM(n) OVER (PARTITION BY file_path)
       * ln((SELECT COUNT(DISTINCT file_path) FROM prose_files) / COUNT(*) OVER (PARTITION BY word)) AS weight
FROM c
"""
