"""Document jobs over ``documents``: token statistics, cleaning, rules and exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import TOKEN_PATTERN
from kestrel.operators import text
from kestrel.session import run_folder
from kestrel.sources import exports
from kestrel.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token across all documents."""
    return text.word_frequencies(_docs(spark, data_dir))


def approx_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent tokens with their counts."""
    return text.top_tokens(_docs(spark, data_dir), 100)


def uncommon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection a: English documents; b: documents of any other known language."""
    lang = F.col("lang")
    return text.uncommon_tokens(_docs(spark, data_dir), lang.isNotNull() & (lang == "en"),
                                lang.isNotNull() & (lang != "en"))


def sorted_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's distinct tokens in code-point order."""
    return text.sorted_distinct_tokens(_docs(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the special characters deleted and its tokens joined with nothing."""
    return text.clean_text(_docs(spark, data_dir))


def long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens longer than seven characters with their position in the document."""
    return text.long_tokens(_docs(spark, data_dir), 7)


def character_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters, decimal digits and capitals per document language."""
    return text.character_profile(_docs(spark, data_dir))


def email_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User names of the tokens that are whole e-mail addresses."""
    return text.email_users(_docs(spark, data_dir))


def validate_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts of the documents for each text rule."""
    return text.validate_rules(_docs(spark, data_dir))


def text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document lines written as text files and read back unchanged."""
    folder = run_folder(spark, "text-export")
    return exports.text_roundtrip(_docs(spark, data_dir), "text", os.path.join(folder, "lines"))


def compressed_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as gzip-compressed JSON lines and read back with their schema."""
    folder = run_folder(spark, "json-gzip-export")
    return exports.json_gzip_roundtrip(_docs(spark, data_dir), os.path.join(folder, "documents"))


# --- DuckDB statements stating what the jobs return ---------------------------------------

_TOKENS = f"regexp_extract_all(text, '{TOKEN_PATTERN}')"

WORD_FREQUENCIES_SQL = f"SELECT token, count(*) AS cnt FROM (SELECT unnest({_TOKENS}) AS token FROM documents) GROUP BY 1"
APPROX_WORD_FREQUENCIES_SQL = (f"SELECT token, CAST(count(*) AS DOUBLE) AS approx_cnt FROM "
                               f"(SELECT unnest({_TOKENS}) AS token FROM documents) GROUP BY 1 "
                               f"ORDER BY count(*) DESC, token LIMIT 100")
UNCOMMON_WORDS_SQL = f"""
SELECT token, CASE WHEN bool_or(is_a) THEN 'a' ELSE 'b' END AS side
FROM (SELECT lang = 'en' AS is_a, unnest({_TOKENS}) AS token FROM documents WHERE lang IS NOT NULL)
GROUP BY token HAVING bool_or(is_a) <> bool_or(NOT is_a)
"""
SORTED_DISTINCT_WORDS_SQL = f"SELECT doc_id, coalesce(list_sort(list_distinct({_TOKENS})), []::VARCHAR[]) AS words FROM documents"
CLEAN_TEXT_SQL = (f"SELECT doc_id, array_to_string(regexp_extract_all(translate(text, '!@#$%^&*()/', ''), "
                  f"'{TOKEN_PATTERN}'), '') AS cleaned FROM documents")
LONG_WORDS_SQL = f"""
SELECT doc_id, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT doc_id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos
  FROM (SELECT doc_id, {_TOKENS} AS toks FROM documents))
WHERE length(token) > 7
"""
CHARACTER_PROFILE_SQL = r"""
SELECT lang, coalesce(sum(len(regexp_extract_all(text, '\p{L}'))), 0) AS letters,
  coalesce(sum(len(regexp_extract_all(text, '\p{Nd}'))), 0) AS digits,
  coalesce(sum(len(regexp_extract_all(text, '\p{Lu}'))), 0) AS capitals
FROM documents GROUP BY lang
"""
EMAIL_USERS_SQL = f"""
SELECT doc_id, split_part(token, '@', 1) AS "user" FROM (SELECT doc_id, unnest({_TOKENS}) AS token FROM documents)
WHERE regexp_full_match(token, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')
"""
_RULES = {
    "length_6_12": "length(text) BETWEEN 6 AND 12",
    "has_lower": r"regexp_matches(text, '\p{Ll}')",
    "has_upper": r"regexp_matches(text, '\p{Lu}')",
    "has_digit": r"regexp_matches(text, '\p{Nd}')",
    "has_special": "regexp_matches(text, '[$#@]')",
    "binary": "regexp_full_match(text, '[01]+')",
}
VALIDATE_TEXT_RULES_SQL = (
    "WITH c AS (SELECT count(*) AS total, "
    + ", ".join(f"count(*) FILTER (WHERE {cond}) AS \"{name}\"" for name, cond in _RULES.items())
    + " FROM documents) "
    + " UNION ALL ".join(f"SELECT '{name}' AS rule, \"{name}\" AS passed, total - \"{name}\" AS failed FROM c"
                         for name in _RULES))
TEXT_ROUNDTRIP_SQL = """
SELECT unnest(string_split(CASE WHEN suffix(text, chr(10)) THEN left(text, length(text) - 1) ELSE text END, chr(10))) AS line
FROM documents WHERE text IS NOT NULL
"""
COMPRESSED_ROUNDTRIP_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents"
