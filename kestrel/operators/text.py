"""Document text jobs. A token is a maximal run of non-white-space characters (Unicode white
space); case, punctuation and Unicode are kept. Tokenising, cleaning and character classes are
regular expressions evaluated in the JVM, and token counts merge partially in every task before
the shuffle, so frequent tokens cost one row per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import tokens

# Characters removed by the default cleaning rule.
SPECIAL_CHARS = "!@#$%^&*()/"
# An e-mail address: user, @, domain labels, a dot and two or more ASCII letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def token_rows(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    return docs.select(*keep, F.explode(tokens(text_col)).alias("token"))


def word_frequencies(docs: DataFrame) -> DataFrame:
    return token_rows(docs).groupBy("token").agg(F.count(F.lit(1)).alias("cnt"))


def top_tokens(docs: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent tokens. Counts merge per task before the shuffle and the top k are
    kept per task, so the result is exact; it is reported as an estimate column."""
    return (word_frequencies(docs).orderBy(F.desc("cnt"), "token").limit(k)
            .select("token", F.col("cnt").cast("double").alias("approx_cnt")))


def uncommon_tokens(docs: DataFrame, is_a, is_b) -> DataFrame:
    """Tokens found in exactly one of two collections, with the side ('a' or 'b')."""
    sided = docs.where(is_a | is_b).select(is_a.alias("_a"), is_b.alias("_b"), F.explode(tokens("text")).alias("token"))
    seen = sided.groupBy("token").agg(F.max("_a").alias("_in_a"), F.max("_b").alias("_in_b"))
    return (seen.where(F.col("_in_a") != F.col("_in_b"))
            .select("token", F.when(F.col("_in_a"), "a").otherwise("b").alias("side")))


def sorted_distinct_tokens(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.array_sort(F.array_distinct(tokens("text"))), F.array().cast("array<string>"))
    return docs.select("doc_id", words.alias("words"))


def clean_text(docs: DataFrame, chars: str = SPECIAL_CHARS, joiner: str = "") -> DataFrame:
    """Delete every character of ``chars``, then rejoin the remaining tokens with ``joiner``."""
    return docs.select("doc_id", F.array_join(tokens(F.translate("text", chars, "")), joiner).alias("cleaned"))


def long_tokens(docs: DataFrame, k: int = 7) -> DataFrame:
    """Tokens longer than k code points with their 0-based position in the document."""
    exploded = docs.select("doc_id", F.posexplode(tokens("text")).alias("pos", "token"))
    return exploded.where(F.length("token") > k).select("doc_id", F.col("pos").cast("int").alias("pos"), "token")


def character_profile(docs: DataFrame) -> DataFrame:
    """Letters, decimal digits and capitals per language, counted as what is left without all others."""
    def total(others: str):
        left = F.length(F.regexp_replace("text", others, ""))
        return F.coalesce(F.sum(left), F.lit(0)).cast("long")

    return docs.groupBy("lang").agg(
        total(r"\P{L}+").alias("letters"), total(r"\P{Nd}+").alias("digits"), total(r"\P{Lu}+").alias("capitals"))


def email_users(docs: DataFrame) -> DataFrame:
    rows = token_rows(docs, keep=("doc_id",))
    return (rows.where(F.col("token").rlike(EMAIL_PATTERN))
            .select("doc_id", F.substring_index("token", "@", 1).alias("user")))


# Text rules checked per document: (name, predicate on the text).
def text_rules(text: str = "text") -> list[tuple[str, object]]:
    t = F.col(text)
    return [
        ("length_6_12", F.length(t).between(6, 12)),
        ("has_lower", t.rlike(r"\p{Ll}")),
        ("has_upper", t.rlike(r"\p{Lu}")),
        ("has_digit", t.rlike(r"\p{Nd}")),
        ("has_special", t.rlike(r"[$#@]")),
        ("binary", t.rlike(r"^[01]+\z")),
    ]


def validate_rules(docs: DataFrame) -> DataFrame:
    """Pass and fail counts per rule in one pass; a NULL text fails every rule."""
    rules = text_rules()
    counts = docs.agg(F.count(F.lit(1)).alias("_total"),
                      *[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules])
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("passed"))
                                  for name, _ in rules]))
    return (counts.select("_total", stacked.alias("r"))
            .select("r.rule", "r.passed", (F.col("_total") - F.col("r.passed")).alias("failed")))
