"""Pseudonymise PII and secrets by replacing them with keyed surrogates of the same type.

The mapping is consistent across the corpus: all mentions of an entity get the same surrogate
regardless of spacing or case, and distinct entities get distinct surrogates. Known given names are
permuted among themselves; no other surrogate ever matches a real entity in the corpus.

Only mentions and the documents containing them are shuffled. Anyone with the key can test guesses
against the output, and Spark query plans expose values derived from it, so keep both confidential.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    first,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from cashcycle.llm.bloom import BloomFilter
from cashcycle.llm.corpus import read_corpus, unwrap_rows, wrapped
from cashcycle.llm.entities import (
    PLAIN_NUMBER,
    infer_gender,
    classify_mention,
    extract_secret_context,
    build_mention_pattern,
    extract_person_names,
    extract_persons,
    extract_titled_names,
    normalize_mention,
)
from cashcycle.llm.surrogates import draw, derive_seed, match_mention_format
from cashcycle.operators.joins import salted_lookup_join
from cashcycle.runtime import materialize

SECRET_CONFIG_KEY = "spark.cashcycle.surrogates.secret"
MAX_ATTEMPTS = 64
_INSECURE_DEFAULT_KEY = "not a secret"

log = logging.getLogger(__name__)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in each row's full ``text`` and add the mention count as ``n_replaced``.

    Texts without mentions, including null and empty ones, are unchanged. ``doc_id`` may be null or
    duplicated, and duplicate rows produce identical output. Other columns pass through, but an
    existing ``n_replaced`` is overwritten. Empty input returns an empty DataFrame.
    """
    mentions = materialize(find_mentions(documents))
    is_pii = col("kind") != PLAIN_NUMBER
    surrogates = assign_surrogates(mentions.filter(is_pii), key)
    formatted_surrogate = match_mention_format(
        col("mention"), col("kind"), col("surrogate")
    )
    new_mention = when(is_pii, formatted_surrogate).otherwise(col("mention"))
    replacement = concat("lead", new_mention).alias("written")
    edits = (
        salted_lookup_join(
            mentions, surrogates, ["kind", "value"], ["document", "position"]
        )
        .groupBy("document")
        .agg(
            first("names", ignorenulls=True).alias("names"),
            sort_array(collect_set(struct("position", replacement)))["written"].alias(
                "written"
            ),
            size(collect_set(when(is_pii, col("position")))).alias("n_replaced"),
        )
    )
    keyed = wrapped(documents, document=_document_key())
    candidates, clean = BloomFilter.of_keys(mentions, "document").split(
        keyed, "document"
    )
    joined = salted_lookup_join(
        candidates, edits, ["document"], ["row.doc_id"], keys_from=mentions
    )

    text = col("row.text")
    segments = split(text, build_mention_pattern(col("names")))
    parts = zip_with(
        segments, "written", lambda segment, edit: concat_ws("", segment, edit)
    )
    rewritten = when(col("written").isNull(), text).otherwise(array_join(parts, ""))
    n_replaced = coalesce("n_replaced", lit(0))
    return unwrap_rows(joined, text=rewritten, n_replaced=n_replaced).union(
        unwrap_rows(clean, n_replaced=lit(0))
    )


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per ``mention`` with its ``document``, ``position``, ``kind`` and ``value``.

    ``gender`` is inferred for given names that follow a title such as Mrs in the document. The
    first mention in each document also carries the person ``names`` detected in that document.
    ``lead`` is the preceding context that identifies a mention as a secret.
    """
    persons = col("persons")
    with_names = documents.select(
        _document_key().alias("document"),
        "text",
        extract_persons(col("text")).alias("persons"),
    ).withColumns(
        {
            "names": extract_person_names(persons),
            "titled": extract_titled_names(persons),
        }
    )
    matches = posexplode(
        regexp_extract_all("text", build_mention_pattern(col("names")), 0)
    )
    return (
        with_names.select(
            "document", "names", "titled", matches.alias("position", "mention")
        )
        .withColumn("lead", extract_secret_context(col("mention")))
        .withColumn("mention", substr("mention", length("lead") + 1))
        .withColumn("gender", infer_gender(col("mention"), col("titled")))
        .drop("titled")
        .withColumn("names", when(col("position") == 0, col("names")))
        .withColumn("kind", classify_mention(col("mention"), col("lead")))
        .withColumn("value", normalize_mention(col("mention"), col("kind")))
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``.

    Each attempt generates one candidate per pending entity. Candidates that match a real value or
    an assigned surrogate are rejected. When candidates collide, the entity with the smallest value
    wins and the rest retry. If a format has too few unused values, an error is raised to avoid
    silently merging entities. Names, email addresses and secrets are lengthened instead. A name's
    ``gender`` is the majority vote of its mentions.
    """
    kind = col("kind")
    value = col("value")
    attempt = col("attempt")
    entities = mentions.groupBy(kind, value).agg(F.round(avg("gender")).alias("gender"))
    pending = materialize(entities.withColumn("attempt", lit(0)))
    reserved = pending.filter(kind != "given_name").select(
        kind, value, value.alias("surrogate")
    )
    seed = derive_seed(key, kind, value, attempt)
    surrogate = draw(key, kind, value, col("gender"), col("seed"), attempt).alias(
        "surrogate"
    )
    assigned = []
    for _ in range(MAX_ATTEMPTS):
        candidates = materialize(
            pending.withColumn("seed", seed).select(kind, value, surrogate)
        )
        used = reduce(DataFrame.unionByName, assigned, reserved)
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        assigned.append(
            materialize(deduplicated.join(used, ["kind", "surrogate"], "left_anti"))
        )
        unassigned = pending.join(assigned[-1], ["kind", "value"], "left_anti")
        pending = materialize(unassigned.withColumn("attempt", attempt + 1))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
    raise RuntimeError(
        f"There are too few unused values of kind {pending.first().kind}."
    )


def _document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text``.

    The id prevents skew from duplicate texts, and the hash distinguishes rows that share an id.
    """
    return concat_ws(":", "doc_id", xxhash64("text"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise every document using the secret key from the session config."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reproduce these surrogates.",
            SECRET_CONFIG_KEY,
        )
    replaced = replace_personal_data(
        read_corpus(spark, data_dir), key or _INSECURE_DEFAULT_KEY
    )
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    return replaced.withColumn("n_chars", n_chars)
