"""Language identification by Bayesian fusion of text content and source metadata.

The posterior of a language is proportional to the product of three factors:

- the likelihood of the text's byte trigrams, learned from labelled texts;
- the likelihood of the language declared in the markup;
- the host prior, smoothed towards its domain, its top-level domain and the whole corpus.

The last two are estimated from the corpus itself, by summing the text-only probabilities per
group. Each row's own contribution is subtracted (leave-one-out) to avoid double counting.

An extra class represents all languages outside the model. It has its own likelihood, and a
declaration of any such language counts as evidence for it.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.evaluation import bind, evaluate_once
from aneroid.llm import words
from aneroid.llm.tasks import Batches, map_batches, text_slices
from aneroid.llm.words import Ragged
from aneroid.operators.skew import join_null_safe, lookup, broadcast_if_small
from aneroid.sources.scratch import materialize

# The ISO 639 code for a text that has no letters or matches no known language.
UNDETERMINED = "und"

_TRIGRAM_BITS = 16
_NO_TRIGRAM = 0
_PSEUDO_COUNT = 0.1

# Mixture weights: the expected fractions of a text quoted from known and from unknown languages,
# and the fraction of an unknown language that is modelled as random bytes.
_QUOTED_KNOWN = 0.1
_QUOTED_OTHER = 0.01
_RANDOM_SHARE = 0.3

# Each byte appears in three overlapping trigrams, so they are not independent evidence.
_OVERLAP = 3

# Grouping levels from coarsest to finest. Each prior is smoothed towards the previous level.
_HOST_LEVELS = ("suffix", "domain", "host")

_MARKUP = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_HTML_LANG_ATTRIBUTE = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"


@dataclass(frozen=True)
class TextModel:
    """Per-language log-likelihood ratios of each trigram relative to random bytes."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def class_ratios(self) -> np.ndarray:
        """Return ``log_ratios`` adjusted for foreign quotations, plus a row for unknown languages.

        An unknown language uses the known languages' trigrams far more evenly, along with many
        unseen ones, so it is modelled as the square roots of their pooled frequencies mixed with
        random bytes. Without the adjustment, a mix of known languages would also score as unknown.
        """
        known = np.exp(self.log_ratios)
        pooled = known.sum(axis=0) / max(len(known), 1)
        sqrt_pooled = np.sqrt(pooled) + np.finfo(np.float32).tiny
        unknown = _RANDOM_SHARE + (1 - _RANDOM_SHARE) * (
            sqrt_pooled / sqrt_pooled.mean()
        )
        mixture = (
            known + _QUOTED_KNOWN * (pooled - known) + _QUOTED_OTHER * (unknown - known)
        )
        log_ratios = np.log(np.vstack([mixture, unknown]))
        log_ratios[:, _NO_TRIGRAM] = 0
        return log_ratios


@dataclass(frozen=True)
class FusionConfig:
    """Parameters for combining text, declaration and host evidence.

    ``smoothing`` is the weight of a group's parent prior, as a pseudo-count of rows. ``honesty`` is
    the prior probability that a declared language is correct. ``min_confidence`` is the minimum
    posterior needed to accept a prediction.
    """

    smoothing: float = 10.0
    honesty: float = 0.9
    min_confidence: float = 0.5


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Hash the trigram centred on each byte to a bucket. Spaces map to ``_NO_TRIGRAM``."""
    text = words.normalised_bytes(texts, words.LETTERS)
    n_bytes = text.bounds[-1]
    codes = np.ndarray(n_bytes, "<u4", text.values, strides=(1,)) << 8
    buckets = codes * np.uint32(words.GOLDEN_GAMMA >> 32) >> (32 - _TRIGRAM_BITS)
    in_word = text.values[1 : n_bytes + 1] != words.SPACE_BYTE
    return Ragged((buckets * in_word).astype(np.intp), text.bounds)


def _language_code(tag: Column) -> Column:
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


def _count_trigrams(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(2**_TRIGRAM_BITS, np.int64))
    for batch in text_slices(batches):
        labels = batch["label"].to_numpy()
        for label in np.unique(labels).tolist():
            trigrams = _hash_trigrams(batch["text"].filter(labels == label))
            counts[label] += np.bincount(trigrams.values, minlength=2**_TRIGRAM_BITS)
    for label, trigram_counts in counts.items():
        observed = np.flatnonzero(trigram_counts)
        labels = np.full(len(observed), label)
        yield pa.record_batch(
            {"label": labels, "trigram": observed, "n": trigram_counts[observed]}
        )


def train_text_model(labelled: DataFrame, max_languages: int = 256) -> TextModel:
    """Train a trigram model on the rows of ``labelled`` (``text``, ``lang``) that have a label.

    The model covers the ``max_languages`` most common labels and uses 256 kB for each.
    """
    labelled = labelled.select(
        "text", _language_code(F.col("lang")).alias("lang")
    ).dropna()
    top_labels = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages)
    )
    languages = sorted(row.lang for row in top_labels.collect())
    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    examples = labelled.select("text", label.alias("label")).filter("label >= 0")
    partial_counts = map_batches(
        examples, _count_trigrams, "label long, trigram long, n long"
    )
    totals = (
        partial_counts.groupBy("label", "trigram").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.full((len(languages), 2**_TRIGRAM_BITS), _PSEUDO_COUNT)
    counts[totals["label"].to_numpy(), totals["trigram"].to_numpy()] += totals[
        "n"
    ].to_numpy()
    counts[:, _NO_TRIGRAM] = _PSEUDO_COUNT
    log_ratios = np.log(counts / counts.mean(axis=1, keepdims=True)).astype(np.float32)
    log_ratios[:, _NO_TRIGRAM] = 0
    return TextModel(tuple(languages), log_ratios)


def _score_texts(log_ratios: Broadcast, batches: Batches) -> Batches:
    for batch in text_slices(batches):
        trigrams = _hash_trigrams(batch["text"])
        starts = trigrams.bounds[:-1]
        scores = np.zeros((len(batch), len(log_ratios.value)))
        for language, ratios in enumerate(log_ratios.value):
            scores[:, language] = (
                np.add.reduceat(ratios.take(trigrams.values), starts) / _OVERLAP
            )
        score_lists = pa.FixedSizeListArray.from_arrays(scores.ravel(), scores.shape[1])
        has_letters = np.maximum.reduceat(trigrams.values, starts) != _NO_TRIGRAM
        yield (
            batch.drop_columns("text")
            .append_column("has_letters", pa.array(has_letters))
            .append_column("log_likelihood", score_lists.cast(pa.list_(pa.float64())))
        )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract the ``key``, visible ``text``, ``declared`` language and ``host`` of web pages."""
    return pages.select(
        F.col("page_id").alias("key"),
        F.regexp_replace("html", _MARKUP, " ").alias("text"),
        F.regexp_extract("html", _HTML_LANG_ATTRIBUTE, 1).alias("declared"),
        F.regexp_extract(F.lower("url"), _HOST, 1).alias("host"),
    )


def _normalise_weights(weights: Column) -> Column:
    def divide(total: Column) -> Column:
        return F.transform(weights, lambda weight: weight / total)

    return F.aggregate(
        weights, F.lit(0.0), lambda total, weight: total + weight, divide
    )


def _softmax(logits: str) -> Column:
    return _normalise_weights(
        bind(
            F.array_max(logits),
            lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
        )
    )


def _expected_language_counts(scored: DataFrame, n_classes: int) -> DataFrame:
    """Compute the expected number of rows per language in each group and in the whole corpus."""
    groups = ", ".join(f"'{level}', {level}" for level in (*_HOST_LEVELS, "declared"))
    counts = F.array(
        *[F.sum(F.col("belief")[language]) for language in range(n_classes)]
    )
    return materialize(
        scored.selectExpr(
            f"explode(map('corpus', '', {groups})) AS (level, name)", "belief"
        )
        .filter("name IS NOT NULL")
        .groupBy("level", "name")
        .agg(counts.alias("tally"))
    )


def _smoothed_prior(counts: Column, parent_prior: Column, smoothing: float) -> Column:
    """Return a group's leave-one-out language distribution, smoothed towards ``parent_prior``."""
    other_counts = F.zip_with(
        counts, "belief", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    smoothed = F.zip_with(
        other_counts, parent_prior, lambda count, prior: count + smoothing * prior
    )
    return F.coalesce(_normalise_weights(smoothed), parent_prior)


def _declaration_likelihood(
    classes: Column, corpus_counts: Column, fusion: FusionConfig, index: Column
) -> Column:
    """Estimate the leave-one-out likelihood of this row's declaration given class ``index``."""
    declared_class = F.when(
        F.array_contains(classes, F.col("declared")), F.col("declared")
    )
    prior = F.when(
        classes[index] == declared_class.otherwise(UNDETERMINED), fusion.honesty
    )
    prior = prior.otherwise((1 - fusion.honesty) / F.size(classes))
    declared_count, total_count = (
        F.greatest(counts[index] - F.col("belief")[index], F.lit(0.0))
        for counts in (F.col("declared_tally"), corpus_counts)
    )
    likelihood = (declared_count + fusion.smoothing * prior) / (
        total_count + fusion.smoothing
    )
    return F.when(F.col("declared").isNull(), 1.0).otherwise(likelihood)


def _with_text_scores(evidence: DataFrame, model: TextModel) -> DataFrame:
    """Replace the text with its ``log_likelihood`` and text-only probabilities (``belief``)."""
    host = F.nullif(F.lower(F.col("host").cast("string")), F.lit(""))
    features = evidence.select(
        "key",
        _language_code(F.col("declared")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.when(host.like("%.%"), F.substring_index(host, ".", -2)).alias("domain"),
        F.when(host.like("%.%.%"), host).alias("host"),
        F.col("text").cast("string"),
    )
    log_ratios = evidence.sparkSession.sparkContext.broadcast(model.class_ratios())
    passthrough_schema = features.drop("text").schema.toDDL()
    schema = f"{passthrough_schema}, has_letters boolean, log_likelihood array<double>"
    row_weight = F.col("has_letters").cast("int")
    probabilities = F.transform(_softmax("log_likelihood"), lambda p: p * row_weight)
    scored = map_batches(features, partial(_score_texts, log_ratios), schema)
    return materialize(scored.withColumn("belief", probabilities))


def identify_languages(
    evidence: DataFrame, model: TextModel, fusion: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict the language of each row of ``evidence`` (``key``, ``text``, ``declared``, ``host``).

    Returns ``key``, ``language``, its posterior ``confidence``, whether the row is ``accepted``,
    and, for comparison, ``text_language`` (the text-only prediction) and ``declared``.

    A null or empty declaration or host is ignored. Text that is null, has no letters or is most
    likely in a language outside the model is labelled ``und`` and rejected. Texts are never
    truncated. Ties go to the language that sorts first. Duplicate rows are each classified and
    counted. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    classes = F.lit([*model.languages, UNDETERMINED])
    n_classes = len(model.languages) + 1
    scored = _with_text_scores(evidence, model)
    counts = _expected_language_counts(scored, n_classes)
    corpus_row = counts.filter("level = 'corpus'").first()
    corpus_counts = F.lit(corpus_row.tally if corpus_row else [0.0] * n_classes)
    for level in (*_HOST_LEVELS, "declared"):
        groups = (
            counts.filter(F.col("level") == level)
            .drop("level")
            .toDF(level, f"{level}_tally")
        )
        scored = lookup(
            scored, groups, [level], ["key"], broadcast_rows=2**22 // (n_classes + 8)
        )
    uniform = F.lit([1 / n_classes] * n_classes)
    scored = scored.withColumn("prior", _smoothed_prior(corpus_counts, uniform, 1.0))
    for level in _HOST_LEVELS:
        prior = _smoothed_prior(
            F.col(f"{level}_tally"), F.col("prior"), fusion.smoothing
        )
        scored = scored.withColumn("prior", prior)

    def log_posterior(log_likelihood: Column, index: Column) -> Column:
        declaration_likelihood = _declaration_likelihood(
            classes, corpus_counts, fusion, index
        )
        return log_likelihood + F.log(F.col("prior")[index] * declaration_likelihood)

    def predict_language(scores: str) -> Column:
        argmax = F.array_position(scores, F.array_max(scores)).cast("int")
        return F.when(F.col("has_letters"), F.element_at(classes, argmax)).otherwise(
            UNDETERMINED
        )

    fused = scored.withColumn(
        "log_posterior", F.transform("log_likelihood", log_posterior)
    )
    # Evaluate once, or a filter on the prediction would recompute each step above per reference.
    fused = fused.withColumn("posterior", evaluate_once(_softmax("log_posterior")))
    language = predict_language("posterior")
    confidence = F.when(F.col("has_letters"), F.array_max("posterior")).otherwise(0.0)
    return fused.select(
        "key",
        language.alias("language"),
        confidence.alias("confidence"),
        ((language != UNDETERMINED) & (confidence >= fusion.min_confidence)).alias(
            "accepted"
        ),
        predict_language("log_likelihood").alias("text_language"),
        "declared",
    )


def filter_identified(
    documents: DataFrame, model: TextModel, fusion: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return the accepted rows of ``documents``, with ``lang`` set to the predicted language.

    A document's ``lang`` is used as its declared language and its ``source`` as its host. Only
    predictions that reject or relabel a document are joined back to the input.
    """
    key = F.struct(
        "doc_id", "lang", "source", F.xxhash64("text").alias("text_hash")
    ).alias("key")
    evidence = documents.select(
        key, "text", F.expr("lang AS declared"), F.expr("source AS host")
    )
    changes = materialize(
        identify_languages(evidence, model, fusion)
        .filter("NOT (accepted AND language <=> key.lang)")
        .groupBy("key")
        .agg(F.min("language").alias("language"), F.min("accepted").alias("accepted"))
    )
    keyed = documents.select(key, F.struct("*").alias("row"))
    accepted = join_null_safe(keyed, broadcast_if_small(changes), ["key"]).filter(
        "accepted IS NOT FALSE"
    )
    relabelled = F.col("row").withField("lang", F.coalesce("language", "row.lang"))
    return accepted.select(relabelled.alias("row")).select("row.*")
