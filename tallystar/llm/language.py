"""Language identification by Bayesian fusion of a page's text, declared language and URL.

    posterior(language) ~ P(text | language) * P(declared | language) * P(language | host)

Only the first factor is trained on labels. The others are estimated from the input by aggregating
text-only predictions (*soft votes*), which gives the reliability of each declared tag and the
language distribution of each host. Host priors are smoothed toward the domain, then the URL suffix,
then the global prior. A page's own vote is excluded from its prior to avoid double counting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

from tallystar.llm.batches import map_batches
from tallystar.llm.tables import (
    skew_safe_join,
    row_key,
    checkpoint_step,
    sanitize_utf8,
    exclude_rows,
)
from tallystar.llm.text_likelihood import UNDETERMINED, TextModel, primary_language
from tallystar.llm.words import to_list_array

# Pseudo-count, in pages, given to the parent prior at each level of the URL hierarchy.
SMOOTHING_PAGES = 10

# Assumed accuracy of a declared language tag before any data is observed.
_INITIAL_DECLARATION_ACCURACY = 0.9

_URL_LEVELS = ("suffix", "domain", "host")

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
_SUFFIX_PATTERN = r"\.([a-z][a-z0-9-]*+)$"
# Handles common second-level domains under country-code TLDs, such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)

_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
)
_MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;"


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Derive the input to :func:`identify_languages` from ``page_id``, ``url`` and ``html``."""
    return pages.select(
        "page_id",
        regexp_replace(
            regexp_replace("html", _BOILERPLATE_PATTERN, " "), _MARKUP_PATTERN, " "
        ).alias("text"),
        regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        col("url").alias("address"),
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    key: str = "page_id",
    min_confidence: float = 0.65,
) -> DataFrame:
    """Return ``key``, the predicted ``language``, ``confidence`` and ``accepted`` for each row.

    ``evidence`` must have the ``key`` column, ``text``, the ``declared`` language tag and an
    ``address`` (a URL, hostname or source name). A row is accepted if its language is supported by
    the model and its confidence is at least ``min_confidence``.

    Text that is null, has no letters or matches no known language is classified as ``und``. Null
    declarations are ignored, and rows without an address are grouped as one host. Ties are broken
    alphabetically. Null and duplicate keys are allowed: every input row produces an output row.
    """
    scored = checkpoint_step(_score_texts(evidence, model, key), "language-evidence")
    languages = model.languages
    n_languages = len(model.languages)
    votes_by_declaration = np.zeros((n_languages + 1, n_languages))
    for row in _sum_votes(scored, n_languages, "declared").collect():
        votes_by_declaration[row.declared] = row.votes
    global_prior = _normalize_weights(votes_by_declaration.sum(axis=0) + 1)
    declaration_likelihoods = _estimate_declaration_likelihoods(
        votes_by_declaration[:n_languages]
    )

    def predict_batch(
        keys, has_letters, log_likelihoods, declared, *votes_by_level
    ) -> tuple:
        text_scores = _lists_to_matrix(log_likelihoods, n_languages)
        own_votes = _compute_soft_votes(text_scores, has_letters)
        prior = global_prior
        for votes in votes_by_level:
            other_votes = np.maximum(
                _lists_to_matrix(votes, n_languages) - own_votes, 0
            )
            prior = _normalize_weights(other_votes + SMOOTHING_PAGES * prior)
        posterior = _softmax(
            text_scores + np.log(prior * declaration_likelihoods[declared])
        )
        posterior[~np.asarray(has_letters)] = np.eye(n_languages)[-1]
        predictions = pa.array(languages).take(posterior.argmax(axis=1))
        return keys, predictions, posterior.max(axis=1).round(6)

    features = skew_safe_join(
        scored, _aggregate_votes_by_host(scored, n_languages), "host"
    ).select(
        key,
        "has_letters",
        "log_likelihoods",
        "declared",
        *(f"{level}_votes" for level in _URL_LEVELS),
    )
    schema = f"{scored.select(key).schema.toDDL()}, language STRING, confidence DOUBLE"
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return map_batches(features, predict_batch, schema).withColumn(
        "accepted", is_accepted
    )


def drop_unidentified(
    documents: DataFrame,
    model: TextModel,
    declared_col: str = "lang",
    address_col: str = "source",
) -> DataFrame:
    """Drop documents that :func:`identify_languages` rejects, preserving all columns."""
    evidence = documents.select(
        row_key(documents).alias("row_key"),
        "text",
        col(declared_col).alias("declared"),
        col(address_col).alias("address"),
    )
    rejected = identify_languages(evidence, model, "row_key").filter("NOT accepted")
    return exclude_rows(documents, rejected)


def _score_texts(evidence: DataFrame, model: TextModel, key: str) -> DataFrame:
    """Compute log-likelihoods and ``votes`` per text, and encode the declared language as an index.

    Languages unknown to the model use the index of ``und``; missing tags use the index after it.
    """
    broadcast_model = evidence.sparkSession.sparkContext.broadcast(model)
    language_to_idx = {
        language: idx for idx, language in enumerate([*model.languages, None])
    }

    def score_batch(
        keys: pa.Array, hosts: pa.Array, tags: pa.Array, texts: pa.Array
    ) -> tuple:
        log_likelihoods, n_trigrams = broadcast_model.value.log_likelihoods(texts)
        declared = [
            language_to_idx.get(tag, language_to_idx[UNDETERMINED])
            for tag in tags.to_pylist()
        ]
        votes = _compute_soft_votes(log_likelihoods, n_trigrams > 0)
        return (
            keys,
            hosts,
            declared,
            n_trigrams > 0,
            _matrix_to_lists(log_likelihoods),
            _matrix_to_lists(votes),
        )

    host = coalesce(regexp_extract(lower("address"), _HOST_PATTERN, 1), lit(""))
    schema = f"""{evidence.select(key).schema.toNullable().toDDL()}, host STRING, declared INT,
        has_letters BOOLEAN, log_likelihoods ARRAY<DOUBLE>, votes ARRAY<DOUBLE>"""
    tag = primary_language("declared").alias("tag")
    return map_batches(
        evidence.select(key, host.alias("host"), tag, sanitize_utf8()),
        score_batch,
        schema,
    )


def _aggregate_votes_by_host(scored: DataFrame, n_languages: int) -> DataFrame:
    """Return the host-, domain- and suffix-level vote totals for each ``host``."""
    domain = nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit(""))
    hosts = _sum_votes(scored, n_languages, "host").withColumns(
        {
            "domain": coalesce(domain, "host"),
            "suffix": regexp_extract("host", _SUFFIX_PATTERN, 1),
        }
    )
    hosts = checkpoint_step(hosts, "hosts")
    enriched = hosts.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        totals = checkpoint_step(
            _sum_votes(hosts, n_languages, level).toDF(level, f"{level}_votes"), level
        )
        enriched = skew_safe_join(
            enriched, totals, level, sizes=hosts.groupBy(level).count()
        )
    return enriched


def _sum_votes(df: DataFrame, n_languages: int, group_col: str) -> DataFrame:
    totals: list[Column] = [F.sum(col("votes")[idx]) for idx in range(n_languages)]
    return df.groupBy(group_col).agg(array(totals).alias("votes"))


def _estimate_declaration_likelihoods(votes: np.ndarray) -> np.ndarray:
    """Estimate ``P(declared | language)``: one row per tag, plus a row of ones for missing tags."""
    n_languages = len(votes)
    prior = (
        _INITIAL_DECLARATION_ACCURACY * np.eye(n_languages)
        + (1 - _INITIAL_DECLARATION_ACCURACY) / n_languages
    )
    return np.vstack(
        [
            _normalize_weights((votes + SMOOTHING_PAGES * prior).T).T,
            np.ones(n_languages),
        ]
    )


def _compute_soft_votes(
    log_likelihoods: np.ndarray, has_letters: np.ndarray | pa.Array
) -> np.ndarray:
    """Return each text's language probabilities, or all zeros for a text without letters."""
    return _softmax(log_likelihoods) * np.asarray(has_letters)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    return _normalize_weights(np.exp(logits - logits.max(axis=1, keepdims=True)))


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _lists_to_matrix(lists: pa.Array, n_cols: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, n_cols)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
