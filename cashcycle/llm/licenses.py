"""Detect each file's declared licence, falling back to that of its nearest ancestor directory.

Licence passages are extracted from anywhere in the text and matched to templates by the cosine
similarity of their unigram and bigram TF-IDF vectors. Vectors are sparse, with one row per non-zero
term, so similarity is computed with a join and a sum. Passages are deduplicated, so a notice shared
by many files is scored once. A licence file applies to its directory tree, and each directory
resolves its nearest licence file by joining on ancestor paths.

IDF is computed over the templates only, and out-of-vocabulary terms get a fixed weight. A passage's
score is therefore independent of the content and number of other files.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    length,
    lit,
    log,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cashcycle.functions.arrays import evaluate_once
from cashcycle.llm.corpus import read_corpus
from cashcycle.llm.license_templates import PROPRIETARY, TEMPLATES
from cashcycle.operators.joins import salted_lookup_join
from cashcycle.runtime import materialize
from cashcycle.session import get_shuffle_partitions

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"
# IDF for terms that appear in no template, roughly equal to that of a common term.
UNKNOWN_TERM_IDF = 2.0

_FILE_KEY = ["doc_id", "path"]
_LICENSE_FILE = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying|copyright)"
    r"(?:[-_][a-z\d-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"
)
_LICENSE_KEYWORD = (
    "(?:licen[cs]|copyright|rights reserved|permission|redistribut|warrant|liab[il]|disclaim"
    "|public domain|unencumbered|free software|released under|creative commons"
    "|under (?:the )?(?:terms of the )?(?:apache|gnu|[al]?gpl|mpl|cc[0 -]))"
)
# Match a line containing a licence keyword, that line plus the next, and a header block of keyword
# lines with gaps of at most six other lines.
_LINE = rf"(?im)^(?=.*{_LICENSE_KEYWORD}).*"
_WRAPPED_LINE = rf"{_LINE}\R.+"
_HEADER = rf"{_LINE}(?:(?:\R.*){{0,6}}?\R(?=.*{_LICENSE_KEYWORD}).*)++(?:\R.+)?"
_SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"
_TERM = r"\p{L}+|\d+(?:\.\d+)?"
# Used to normalise "Version 3", "v3" and "3.0" to the same token.
_VERSION_MARK = r"(?:\bv(?:ersion)?|(?<=pl)v)[\s.]*+(?=\d)|(?<=\d)\.0(?!\.?\d)"
# A licence name may wrap onto the line before or after the keyword line.
_LINE_IN_CONTEXT = (
    rf"(?im)^(?=(?:.*+\R)?.*{_LICENSE_KEYWORD}).*(?:\R(?!.*{_LICENSE_KEYWORD}).+)?"
)
# A clause that mentions a licence without granting it. Title-case words before "under" are not
# matched, as they would start a new sentence.
_NEGATION = (
    r"(?i)\b(?:(?:(?:can)?not|never|no longer)"
    r"(?:[\s,#*/]++(?!(?:but|except|is|are|under)\b)(?-i:\p{Ll}++|\p{Lu}++\b))*+[\s,#*/]++under"
    r"|unlike|(?:in)?compatible\s+with)\b(?:(?!\bbut\b)[^,;.]|\.(?=\d))*+"
)
# Capture up to 16 words of a grant clause. The licence name may end at any of them.
_GRANT = (
    r"(?<!\S)(?:(?=(?:licensed )?under )"
    r"|(?<=(?:terms of|conditions of|covered by|governed by|subject to) )"
    r"|(?<=\b(?:is|are) )(?=(?:\S+ ){1,3}licensed))(?=(\S+(?: \S+){0,15}))"
)
_SPDX_TAG_PREFIX = "SPDX-License-Identifier: "
_IDENTIFIER = r"\w[\w.+-]*+"
_SPDX_TAG = (
    rf"(?i){_SPDX_TAG_PREFIX.strip()}[ \t(]*+"
    rf"({_IDENTIFIER}(?:[ )]++(?:AND|OR|WITH)[ (]++{_IDENTIFIER})*+)"
)
# Operators, exceptions and suffixes to strip from an SPDX expression, leaving licence identifiers.
_SPDX_TAG_SYNTAX = rf"(?i) WITH {_IDENTIFIER}|-only|-or-later|\+|[ )](?:AND|OR)[ (]"
# Copyright holder lines are stripped because they differ between copies of a licence.
_COPYRIGHT_LINE = r"(?im)^\W*copyright (?:\(c\)|©|\d)(?!.*(?:licen[cs]|reserved)).*"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence and its origin for each row of ``doc_id``, ``path`` and ``text``.

    ``templates`` holds (licence identifier, text) pairs. The result has ``doc_id``, ``path``,
    ``license``, ``similarity``, ``origin`` (``license_file``, ``header`` or ``inherited``),
    ``license_path`` (the declaring file) and ``stated`` (all licences declared in the file itself).
    If no licence is found, ``stated`` is empty and the other licence columns are null.

    If a file or directory has several licences, the one with the most matching text is chosen, with
    ties going to the last in code point order. Any licence takes precedence over a bare "All rights
    reserved". A licence file that is null, empty or matches no template gets ``NOASSERTION`` and
    overrides licences from ancestor directories. A file whose SPDX tag or licence version has no
    template also gets ``NOASSERTION``.

    Texts are searched in full regardless of length. Rows with a null path inherit no licence, and
    ``doc_id`` is only passed through. Duplicate rows are preserved, extra columns are ignored, and
    empty input produces empty output.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    passages = _extract_license_passages(coalesce("text", lit("")), is_license_file)
    scanned = files.select(
        "doc_id",
        "path",
        is_license_file.alias("is_license_file"),
        passages.alias("passages"),
    )
    scanned = materialize(scanned.withColumn("wording", xxhash64("passages")))
    declared = materialize(
        _detect_declared_licenses(scanned, templates, min_similarity)
    )

    skip_lookup = (size("passages") == 0) & ~col("is_license_file")
    skipped, candidates = (
        scanned.filter(cond).drop("passages") for cond in (skip_lookup, ~skip_lookup)
    )
    candidates = salted_lookup_join(candidates, declared, ["wording"], _FILE_KEY)
    fallback_match = _match_struct(
        lit(0.0), lit(UNRECOGNISED), lit(None).cast("double")
    )
    own_match = coalesce("own", when(col("is_license_file"), fallback_match))
    candidates = materialize(candidates.withColumn("own", own_match))
    inherited = _resolve_inherited_licenses(
        scanned, candidates.filter("is_license_file")
    )

    df = candidates.unionByName(skipped, allowMissingColumns=True).withColumn(
        "folder", _folder()
    )
    df = salted_lookup_join(df, inherited, ["folder"], _FILE_KEY)
    is_declared = col("own").isNotNull()
    resolved_match = coalesce("own", "nearest.own")
    origin = (
        when(col("is_license_file"), "license_file")
        .when(is_declared, "header")
        .when(resolved_match.isNotNull(), "inherited")
    )
    return df.select(
        "doc_id",
        "path",
        resolved_match["license"].alias("license"),
        resolved_match["similarity"].alias("similarity"),
        origin.alias("origin"),
        when(is_declared, col("path"))
        .otherwise(col("nearest.path"))
        .alias("license_path"),
        coalesce("stated", array().cast("array<string>")).alias("stated"),
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the closest template's ``license``, ``similarity`` and ``evidence`` per ``id``.

    ``evidence`` is the similarity multiplied by the template vector's L2 norm, so long matches
    outweigh short ones. ``template`` is the index into ``templates``, and ``within`` lists the
    templates that contain every term of the passage. ``lacks_number`` is true if the template
    contains numbers, such as a version, and none of them appear in the passage.
    """
    template_terms = _count_terms(
        _create_template_df(passages.sparkSession, templates), ["id", "license"]
    )
    idf = 1 + log(lit(len(templates)) / count("*").over(Window.partitionBy("term")))
    id_window = Window.partitionBy("id")
    is_number = col("term").rlike(r"^[\d.]+$")
    weight = (1 + log("count")) * coalesce("rarity", lit(UNKNOWN_TERM_IDF))
    template_terms = materialize(
        template_terms.withColumn("rarity", idf).select(
            col("id").alias("template"),
            "license",
            "term",
            "rarity",
            weight.alias("template_weight"),
            sqrt(F.sum(weight**2).over(id_window)).alias("template_norm"),
            bool_or(is_number).over(id_window).alias("has_number"),
        )
    )
    # The templates come from driver memory, so their terms are small enough to broadcast.
    idf_lookup = broadcast(template_terms.select("term", "rarity").distinct())
    passage_terms = _count_terms(passages, ["id"]).join(idf_lookup, "term", "left")
    # Terms are already partitioned by passage id, so the remaining steps need no shuffle.
    vectors = passage_terms.select(
        "id",
        "term",
        weight.alias("weight"),
        sqrt(F.sum(weight**2).over(id_window)).alias("norm"),
        count("*").over(id_window).alias("n_terms"),
    )

    projection = F.sum(col("weight") * col("template_weight")) / col("template_norm")
    lacks_number = (col("has_number") & ~bool_or(is_number)).alias("lacks_number")
    closest = F.max(
        struct("projection", "license", "template_norm", "template", "lacks_number")
    )
    similarity = F.round(col("closest.projection") / col("norm"), 6)
    full_overlaps = F.filter(
        "overlaps", lambda overlap: overlap["n_shared"] == col("n_terms")
    )
    overlaps = collect_list(struct("template", "n_shared"))
    return (
        vectors.join(broadcast(template_terms), "term")
        .groupBy(
            "id",
            "norm",
            "n_terms",
            "template",
            "license",
            "template_norm",
            "has_number",
        )
        .agg(
            F.round(projection, 9).alias("projection"),
            count("*").alias("n_shared"),
            lacks_number,
        )
        .groupBy("id", "norm", "n_terms")
        .agg(closest.alias("closest"), overlaps.alias("overlaps"))
        .select(
            "id",
            "closest.license",
            similarity.alias("similarity"),
            F.round(similarity * col("closest.template_norm"), 6).alias("evidence"),
            "closest.template",
            full_overlaps["template"].alias("within"),
            "closest.lacks_number",
        )
    )


def _count_terms(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count the occurrences of each unigram and bigram per text."""
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda left, right: concat(left, lit(" "), right)
    )
    # Repartition before exploding to avoid shuffling thousands of term rows per full licence.
    return (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), *key_cols)
        .select(*key_cols, _words(col("text")).alias("words"))
        .select(
            *key_cols, explode(concat("words", array_compact(bigrams))).alias("term")
        )
        .groupBy(*key_cols, "term")
        .count()
    )


def _words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(
        regexp_replace(normalized, _VERSION_MARK, " "), lit(_TERM), 0
    )


def _create_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    licenses, texts = zip(*templates)
    table = pa.table({"id": range(len(texts)), "text": texts, "license": licenses})
    return spark.createDataFrame(table)


def _extract_license_passages(text: Column, is_license_file: Column) -> Column:
    """Extract SPDX tags and licence-related prose, plus the full text of licence files."""
    expressions = array_join(regexp_extract_all(text, lit(_SPDX_TAG), 1), " ")
    spdx_id_text = regexp_replace(expressions, _SPDX_TAG_SYNTAX, " ")
    spdx_ids = regexp_extract_all(spdx_id_text, lit(_IDENTIFIER), 0)
    tags = transform(
        spdx_ids, lambda identifier: concat(lit(_SPDX_TAG_PREFIX), identifier)
    )
    without_copyright = regexp_replace(text, _COPYRIGHT_LINE, "")
    prose = regexp_replace(
        regexp_replace(without_copyright, _SPDX_TAG, ""), _NEGATION, " "
    )
    full_text = array(when(is_license_file, without_copyright))
    passages = array_distinct(
        concat(tags, evaluate_once(prose, _extract_prose_passages), full_text)
    )
    is_candidate = is_license_file | text.rlike(f"(?i){_LICENSE_KEYWORD}")
    return when(is_candidate, array_compact(passages)).otherwise(
        array().cast("array<string>")
    )


def _extract_prose_passages(text: Column) -> Column:
    def build_prefixes(grant: Column) -> Column:
        lengths = sequence(lit(1), regexp_count(grant, lit(" ")) + 1)
        return transform(
            lengths,
            lambda n_words: call_function("substring_index", grant, lit(" "), n_words),
        )

    lines, wrapped_lines, headers, contexts = (
        regexp_extract_all(text, lit(pattern), 0)
        for pattern in (_LINE, _WRAPPED_LINE, _HEADER, _LINE_IN_CONTEXT)
    )
    sentences = flatten(transform(lines, lambda line: split(line, _SENTENCE_END)))
    license_sentences = F.filter(
        sentences, lambda sentence: sentence.rlike(f"(?i){_LICENSE_KEYWORD}")
    )
    # Combine all licence-related lines into one extra passage, regardless of the gaps between them.
    combined = array_join(contexts, "\n")
    words = array_join(_words(combined), " ")
    grants = flatten(
        transform(regexp_extract_all(words, lit(_GRANT), 1), build_prefixes)
    )
    return concat(
        grants, license_sentences, lines, wrapped_lines, headers, array(combined)
    )


def _match_struct(evidence: Column, license_id: Column, similarity: Column) -> Column:
    """Build a licence match struct that sorts by match strength."""
    is_grant = ~license_id.isin(PROPRIETARY, UNRECOGNISED)
    fields = {"is_grant": is_grant, "evidence": evidence, "license": license_id}
    return struct(
        *[v.alias(name) for name, v in fields.items()], similarity.alias("similarity")
    )


def _detect_declared_licenses(
    scanned: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best match and all licences per ``wording`` (the hash of a file's passages)."""
    passage_sets = materialize(
        scanned.select("wording", "passages").dropDuplicates(["wording"])
    )
    passages = passage_sets.select("wording", explode("passages").alias("text"))
    passages = passages.withColumn("id", xxhash64("text"))
    matches = materialize(
        match_templates(passages.select("id", "text").distinct(), templates)
    )
    is_tag = col("text").rlike(rf"\A{_SPDX_TAG_PREFIX}{_IDENTIFIER}\z").alias("is_tag")
    passages = passages.select("wording", "id", is_tag)
    matched = salted_lookup_join(passages, matches, ["id"], ["wording"], "inner")
    # An inexact SPDX tag match or a version mismatch indicates a different licence.
    is_mismatch = col("lacks_number") | col("is_tag") & (col("similarity") < 1)
    matched = matched.filter(
        col("is_tag") | (col("similarity") >= min_similarity)
    ).withColumn("license", when(is_mismatch, UNRECOGNISED).otherwise(col("license")))
    is_declaration = col("is_tag") | (col("license") != UNRECOGNISED)
    match = _match_struct(col("evidence"), col("license"), col("similarity"))
    aggregated = matched.groupBy("wording").agg(
        F.max(struct(match.alias("own"), "template")).alias("best"),
        collect_set(when(is_declaration, struct("license", "within"))).alias("all"),
    )
    # Passages contained in the best template, such as its title or references to related licences,
    # do not declare an additional licence.
    additional = F.filter(
        "all", lambda x: ~array_contains(x["within"], col("best.template"))
    )
    declared = array_union(array("best.own.license"), additional["license"])
    return aggregated.select(
        "wording", "best.own", sort_array(declared).alias("stated")
    )


def _folder() -> Column:
    """Return the directory part of ``path``, including the trailing slash."""
    return regexp_extract("path", "(?s)^.*/", 0)


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the ``nearest`` licence file and its licence for each ``folder`` at or below one."""
    declared = license_files.groupBy(_folder().alias("ancestor")).agg(
        F.max(struct("own", "path")).alias("nearest")
    )
    folder = col("folder")
    ancestors = transform(
        sequence(lit(0), regexp_count(folder, lit("/"))),
        lambda depth: when(depth == 0, "").otherwise(
            concat(call_function("substring_index", folder, lit("/"), depth), lit("/"))
        ),
    )
    folders = materialize(files.select(_folder().alias("folder")).distinct())
    folder_ancestors = folders.select(folder, explode(ancestors).alias("ancestor"))
    joined = salted_lookup_join(
        folder_ancestors, declared, ["ancestor"], ["folder"], "inner"
    )
    return joined.groupBy(folder).agg(
        max_by("nearest", length("ancestor")).alias("nearest")
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared or inherited licence for each row of the ``files`` table."""
    return scan_licenses(read_corpus(spark, data_dir, "files"))
