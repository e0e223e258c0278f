"""Secret scanning for text. High-recall patterns find candidates and a random forest filters out false positives.

Scanning, feature extraction and scoring use only DataFrame functions.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.raw_json import evaluate_once
from plumbline.llm.random_forest import RandomForest, fit_forest
from plumbline.llm.tables import sanitise_text
from plumbline.runtime import get_cpu_bound_partition_count

CONTEXT_CHARACTERS = 40

# A candidate is a value that follows `=` or `:`, or a long token with a digit or a camelCase boundary.
_VALUE_PATTERN = r"""[^\s"'`,;&@/=:][^\s"'`,;&=:]{5,}+={0,2}"""
_AFTER_ASSIGNMENT = r"""(?<=[=:] ?["'`]?)"""
_TOKEN_PATTERN = r"[\w+/-]{16,}+(?:\.[\w+/-]{6,}+)*+={0,2}"
_RANDOM_TOKEN_LOOKAHEAD = r"(?=[\w+/-]{16})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))"
_CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{_AFTER_ASSIGNMENT}{_VALUE_PATTERN}|{_RANDOM_TOKEN_LOOKAHEAD}{_TOKEN_PATTERN})"

# Words that are common in identifiers and placeholders. Generated secrets contain them only by chance.
DICTIONARY = """
    access account admin all and api app application array auth base buffer build cache change check class client
    code config connection content context controller count create data database default delete dummy element enter
    env error event example factory fake false field file for format from function get handler here http index info
    input insert instance item json key label length list listener load local login manager max message method model
    module name new none not null number object option output page pass password path placeholder private process
    project public query read redacted replace request required response result sample secret server service session
    set setting size state store string system table test text the this time todo token true type undefined update
    url user util value version view with word write xxx your
""".split()
# Context words that indicate a secret, and those that indicate a harmless generated string.
SECRET_WORDS = """
    apikey auth authorization bearer credential credentials key pass passwd password pwd secret token
""".split()
NON_SECRET_WORDS = """
    checksum commit digest etag fingerprint hash id integrity md5 public revision sha1 sha256 uuid
""".split()
EXAMPLE_WORDS = "dummy example fake placeholder sample".split()
# Path components where live secrets are rare, and those where they are common.
EXAMPLE_PATHS = "doc docs example examples fixture fixtures lock mock sample samples spec sum test tests".split()
SETTINGS_PATHS = "cfg conf config credentials deploy env ini prod properties secrets settings toml yaml yml".split()


def find_candidates(documents: DataFrame, path: str = "path") -> DataFrame:
    """Extract non-overlapping candidate secrets from `documents` (doc_id, text, `path`), matching left to right.

    Returns doc_id, path, start and end (code point offsets, end exclusive), value, and the context columns `before`
    and `after`. Each holds up to `CONTEXT_CHARACTERS` of the same line and stops at the adjacent candidate. Null or
    empty texts yield no candidates, a null path becomes "", and duplicate rows are reported once.
    """
    path_col = sanitise_text(F.col(path).cast("string")).alias("path")
    texts_df = documents.select("doc_id", path_col, sanitise_text("text").alias("text"))
    matches_df = texts_df.withColumn(
        "values",
        evaluate_once(F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0)),
    )
    split_df = matches_df.filter(F.array_size("values") > 0).select(
        "doc_id",
        "path",
        F.xxhash64("text").alias("text_hash"),
        "values",
        F.split("text", _CANDIDATE_PATTERN).alias("gaps"),
    )
    keys = ["doc_id", "path", "text_hash"]
    gap = F.get("gaps", "number")
    next_gap = F.get("gaps", F.col("number") + 1)
    exploded_df = split_df.select(
        *keys, "gaps", F.posexplode("values").alias("number", "value")
    ).select(
        *keys,
        "number",
        "value",
        (F.length(gap) + F.length("value")).alias("advance"),
        F.substring_index(F.right(gap, F.lit(CONTEXT_CHARACTERS)), "\n", -1).alias(
            "before"
        ),
        F.substring_index(F.left(next_gap, F.lit(CONTEXT_CHARACTERS)), "\n", 1).alias(
            "after"
        ),
    )
    deduped_df = exploded_df.distinct().repartition(
        get_cpu_bound_partition_count(documents.sparkSession), *keys
    )
    offsets_df = deduped_df.withColumn(
        "end", F.sum("advance").over(Window.partitionBy(*keys).orderBy("number"))
    )
    start = (F.col("end") - F.length("value")).alias("start")
    return offsets_df.select("doc_id", "path", start, "end", "value", "before", "after")


def fit_secret_filter(
    findings: DataFrame, max_rows: int = 20_000, num_trees: int = 32
) -> RandomForest:
    """Train the false-positive filter on labelled `findings` (value, before, after, path, is_secret).

    At most `max_rows` distinct findings are sampled by hash; only their features are collected to the driver. Null
    strings are treated as empty, and unlabelled findings are skipped. With no labels, the model keeps every candidate.
    """
    text_cols = [
        sanitise_text(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    labelled_df = (
        findings.select(*text_cols, F.col("is_secret").cast("boolean").cast("int"))
        .dropna()
        .distinct()
    )
    sample_df = labelled_df.orderBy(F.xxhash64(*labelled_df.columns)).limit(max_rows)
    features = _build_feature_columns()
    training_data = np.array(
        sorted(
            _with_features(sample_df, features).select(*features, "is_secret").collect()
        ),
        float,
    )
    if not len(training_data):
        return RandomForest(tuple(features), (1.0,))
    return fit_forest(
        training_data[:, :-1], training_data[:, -1], list(features), num_trees
    )


def score_candidates(candidates: DataFrame, forest: RandomForest) -> DataFrame:
    """Add `score`, the predicted probability that the candidate is a live secret."""
    # Block predicate pushdown: a filter on a plain column would recompute the features in every node of every tree.
    score = evaluate_once(forest.probability()).alias("score")
    return _with_features(candidates, _build_feature_columns()).select(
        *candidates.columns, score
    )


def scan_secrets(
    documents: DataFrame,
    forest: RandomForest,
    path: str = "path",
    min_score: float = 0.5,
) -> DataFrame:
    """Return candidates scoring at least `min_score`, as (doc_id, path, start, end, preview, value_sha256, score).

    Full secret values are omitted from the output. See `find_candidates` for null and duplicate handling.
    """
    secrets_df = score_candidates(find_candidates(documents, path), forest).filter(
        F.col("score") >= min_score
    )
    preview = F.concat(
        F.left("value", F.least(F.lit(4), F.floor(F.length("value") / 6)).cast("int")),
        F.lit("…"),
    )
    digest = F.sha2("value", 256).alias("value_sha256")
    return secrets_df.select(
        "doc_id", "path", "start", "end", preview.alias("preview"), digest, "score"
    )


def _with_features(candidates: DataFrame, features: dict[str, Column]) -> DataFrame:
    def split_words(text_col: str) -> Column:
        """Split into lowercase words, also at camelCase boundaries. Drop email domains, which are not useful context."""
        return F.split(
            F.lower(F.regexp_replace(text_col, r"(?<=[a-z])(?=[A-Z])|@[\w.-]++", " ")),
            "[^a-z0-9]+",
        )

    tokenised_df = candidates.withColumns(
        {
            "letters": F.split("value", ""),
            "words_before": F.reverse(F.array_remove(split_words("before"), "")),
            "words_after": split_words("after"),
            "path_words": split_words("path"),
        }
    )
    return tokenised_df.withColumns(
        {name: feature.cast("double") for name, feature in features.items()}
    )


def _build_feature_columns() -> dict[str, Column]:
    value = F.col("value")
    length = F.greatest(F.length("value"), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def contains_any(words: Column | str, keywords: list[str]) -> Column:
        return F.arrays_overlap(words, F.lit(keywords))

    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - F.length(F.replace(value, char)) / length
        return acc - F.zeroifnull(frequency * F.log2(frequency))

    preceding_words = F.slice("words_before", 1, 2)
    context_words = F.concat("words_before", "words_after")
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    return {
        "length": F.length(value),
        "entropy": F.aggregate(
            F.array_distinct("letters"), F.lit(0.0), add_entropy_term
        ),
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "separator_share": match_ratio("[-_./]"),
        "is_hexadecimal": value.rlike("^[0-9a-fA-F]++$"),
        "has_brackets": value.rlike(r"[<({\[]"),
        "class_transitions": match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        "digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "vowel_transitions": match_ratio(
            "(?i)[aeiou](?=[b-z&&[^eiou]])|[b-z&&[^eiou]](?=[aeiou])"
        ),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        "in_example_path": contains_any("path_words", EXAMPLE_PATHS),
        "in_settings_path": contains_any("path_words", SETTINGS_PATHS),
        "follows_secret_word": contains_any(preceding_words, SECRET_WORDS),
        "follows_harmless_word": contains_any(preceding_words, NON_SECRET_WORDS),
        "near_secret_word": contains_any(context_words, SECRET_WORDS),
        "near_example_word": contains_any(context_words, EXAMPLE_WORDS),
        "is_assigned": F.col("before").rlike(f"{_AFTER_ASSIGNMENT}$"),
        "is_quoted": F.col("before").rlike("""["'`]$"""),
    }
