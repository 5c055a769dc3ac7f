"""Filter out documents with high perplexity under a language model trained on trusted text.

Each language has two models, one per fold of its trusted texts, and every text is scored out of fold.
Trusted texts therefore score like any other good text, and their quantile is an unbiased threshold
however much low-quality text the corpus contains. The quantile is high because good texts have a long
tail: those that are very short, or that quote another language at length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.functions.expressions import double, first_match
from tripmosaic.llm.batches import small_arrow_batches
from tripmosaic.llm.corpus import DOCUMENT_KEY, drop_rejected
from tripmosaic.llm.kneser_ney import HAS_WORDS, LanguageModels
from tripmosaic.operators.joins import broadcast_if_small, lookup_join
from tripmosaic.operators.quantiles import quantile_table
from tripmosaic.operators.reshape import union_all
from tripmosaic.sources.scratch import materialise, scratch_scope, temporary_copy

# Null-safe key, so that a null language is treated as a separate language.
LANGUAGE_KEY_EXPR = "coalesce(concat('=', lang), '')"
FOLD_EXPR = "pmod(xxhash64(text), 2)"
TEXT_KEY_EXPR = f"xxhash64({LANGUAGE_KEY_EXPR}, text) AS key"


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the IDs of documents labelled good at least once and never bad or toxic, ignoring null labels."""
    is_trusted = F.expr("min(quality) = 1 AND NOT max(toxic) <=> 1 AS is_trusted")
    return (
        labels.groupBy("doc_id").agg(is_trusted).filter("is_trusted").select("doc_id")
    )


def classify(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 3.0,
    order: int = 3,
) -> DataFrame:
    """Return ``document``, ``lang``, ``perplexity``, ``threshold``, ``band`` and ``keep`` for every row.

    ``trusted`` lists the ``doc_id`` of the training texts, all of which are used. The threshold is
    ``tolerance`` times their perplexity ``quantile``. The band (head, middle or tail) is the text's
    perplexity tercile within its language. Texts are deduplicated for training and quantiles.

    A text that is null or has no words has no perplexity and is rejected. A text with no model or no
    threshold, because its language has too little trusted text, cannot be evaluated and is kept.
    Duplicate rows are preserved in the result, and other columns are ignored.
    """
    with scratch_scope(docs.sparkSession) as retain, small_arrow_batches(
        docs.sparkSession
    ):
        trusted_ids = materialise(trusted.select("doc_id"))
        trusted_docs = docs.select("doc_id", "lang", "text").join(
            broadcast_if_small(trusted_ids, trusted_ids.count()), "doc_id", "semi"
        )
        fold_results = [
            _score_held_out_fold(docs, trusted_docs, fold, order) for fold in (0, 1)
        ]
        scores, trusted_keys = map(union_all, zip(*fold_results, strict=True))
        keyed_docs = materialise(
            docs.selectExpr(
                DOCUMENT_KEY,
                "lang",
                TEXT_KEY_EXPR,
                f"coalesce({HAS_WORDS}, false) AS has_words",
            )
        )
        scored = retain(
            lookup_join(keyed_docs, scores, ["key"], scores.count()).selectExpr(
                "*", f"{LANGUAGE_KEY_EXPR} AS language"
            )
        )
        thresholds = _compute_thresholds(scored, trusted_keys, quantile)

    band = first_match(
        [
            ("nats <= head", "'head'"),
            ("nats <= middle", "'middle'"),
            ("nats > middle", "'tail'"),
        ]
    )
    return (
        scored.join(F.broadcast(thresholds), "language", "left")
        .selectExpr(
            "*",
            "exp(nats) AS perplexity",
            f"{double(tolerance)} * exp(usual) AS threshold",
        )
        .selectExpr(
            "document",
            "lang",
            "perplexity",
            "threshold",
            f"{band} AS band",
            "has_words AND coalesce(perplexity <= threshold, true) AS keep",
        )
    )


def drop_low_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the rows that ``classify`` keeps, with all their original columns."""
    return drop_rejected(
        docs, materialise(classify(docs, trusted).filter("NOT keep").select("document"))
    )


def _score_held_out_fold(
    docs: DataFrame, trusted_docs: DataFrame, train_fold: int, order: int
) -> tuple[DataFrame, DataFrame]:
    """Train on one fold of ``trusted_docs``; return the other fold's scores and the training texts' keys.

    The models are released on return, so only one fold's models use disk space at a time.
    """
    with scratch_scope(docs.sparkSession) as retain:
        with temporary_copy(
            trusted_docs.filter(f"{FOLD_EXPR} = {train_fold}")
            .select("lang", "text")
            .distinct()
        ) as training:
            models = LanguageModels.fit(
                training.selectExpr(f"{LANGUAGE_KEY_EXPR} AS model", "text"), order
            )
            trusted_keys = retain(training.selectExpr(TEXT_KEY_EXPR))
        held_out = docs.filter(f"{FOLD_EXPR} != {train_fold}").selectExpr(
            TEXT_KEY_EXPR, f"{LANGUAGE_KEY_EXPR} AS model", "text"
        )
        return retain(models.cross_entropy(held_out)), trusted_keys


def _compute_thresholds(
    scored: DataFrame, trusted_keys: DataFrame, quantile: float
) -> DataFrame:
    """Compute exact cross-entropy quantiles (in nats, to three decimals) for each language with a model."""
    distinct_scores = scored.selectExpr(
        "key", "language", "round(nats, 3) AS value"
    ).distinct()
    combined = distinct_scores.withColumn("trusted", F.lit(False)).union(
        distinct_scores.join(trusted_keys, "key", "semi").withColumn(
            "trusted", F.lit(True)
        )
    )
    quantiles = quantile_table(
        combined,
        ["language", "trusted"],
        {"head": 1 / 3, "middle": 2 / 3, "usual": quantile},
    )
    terciles = quantiles.filter("NOT trusted").select("language", "head", "middle")
    return terciles.join(
        quantiles.filter("trusted").select("language", "usual"), "language", "left"
    )
