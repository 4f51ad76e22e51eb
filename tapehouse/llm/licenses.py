"""License notice detection with a trained paragraph classifier.

A multinomial logistic regression on word unigrams and bigrams classifies each paragraph as a
license family or as unknown, a class trained on background text sampled from the corpus. The
probabilities are calibrated on held-out examples. A prediction is confirmed only if the paragraph
also contains a near-verbatim match for a notice of that family.

The trained model compiles to a single SQL expression, so a scan needs no shuffle or Python UDF.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import with_pushdown_barrier
from tapehouse.llm.corpus import (
    bounded_sample,
    bind_once,
    hash_to_unit_interval,
    text_or_empty,
)
from tapehouse.llm.license_notices import NOTICE_PREFIXES, known_notices, hard_negatives
from tapehouse.sources.scratch import materialize

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.75

# Matches any newline except a hard wrap: a mid-sentence break after a line of 45 to 100 characters
# and before a line of at most 100.
_PARAGRAPH_BREAK = r"(?md)\n(?:(?<!^.{44,99}[^\s.!?] ?\r?\n)|(?=.{101}))"

_NUM_VARIANTS = 6
_NUM_CONTEXTS = 256
_CALIBRATION_FRACTION = 0.25
_TEMPERATURES = [2 ** (step / 2) for step in range(-2, 4)]
_UNKNOWN_CLASS_BIASES = [step / 2 for step in range(-4, 5)]
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class LicenseModel:
    """A license classifier and the notice templates used to confirm its predictions.

    The first entry of ``classes`` is the unknown class. ``weights`` maps each n-gram to one
    coefficient per class, and ``templates`` maps each family to the bigrams of each of its notices.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = 0.5,
        min_similarity: float = MIN_SIMILARITY,
    ) -> DataFrame:
        """Return ``doc_id``, ``license``, ``licenses`` and ``findings`` for each row of ``docs``.

        Every paragraph is classified. A paragraph is a single line, or several hard-wrapped lines
        as in a file header. A finding is a ``paragraph`` (zero-based index) whose predicted
        ``family`` has at least ``min_probability``. It is ``confirmed`` if its ``similarity``, the
        largest fraction of any one notice's bigrams that it contains, is at least
        ``min_similarity``. ``licenses`` lists the confirmed families and ``license`` is the most
        probable one, with ties broken by position in the text.

        ``license`` is unknown if no finding is confirmed, including for null and empty texts.
        Duplicate rows and null ids are scanned normally, extra columns are ignored, and empty
        input returns no rows.
        """

        def classify_paragraph(text: Column, index: Column) -> Column:
            return bind_once(
                _softmax(self.margins(_extract_ngrams(text, self.weights))),
                lambda probs: F.struct(
                    index.alias("paragraph"),
                    F.lit(self.classes)[
                        F.array_position(probs, F.array_max(probs)) - 1
                    ].alias("family"),
                    F.array_max(probs).alias("probability"),
                    text.alias("text"),
                ),
            )

        def verify_prediction(prediction: Column) -> Column:
            notices = _large_literal(
                self.templates, "map<string, array<array<string>>>"
            )[prediction["family"]]
            return bind_once(
                _notice_similarity(prediction["text"], notices),
                lambda similarity: prediction.dropFields("text")
                .withField("similarity", similarity)
                .withField("confirmed", similarity >= min_similarity),
            )

        predictions = F.filter(
            F.transform(_split_paragraphs(), classify_paragraph),
            lambda prediction: (prediction["family"] != UNKNOWN)
            & (prediction["probability"] >= min_probability),
        )
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])
        sort_keys = F.transform(
            confirmed,
            lambda finding: F.struct(
                -finding.probability, finding.paragraph, finding.family.alias("family")
            ),
        )
        return docs.select(
            "doc_id",
            with_pushdown_barrier(F.transform(predictions, verify_prediction)).alias(
                "findings"
            ),
        ).select(
            "doc_id",
            F.coalesce(F.array_min(sort_keys)["family"], F.lit(UNKNOWN)).alias(
                "license"
            ),
            F.sort_array(F.array_distinct(confirmed["family"])).alias("licenses"),
            "findings",
        )

    def margins(self, ngrams: Column) -> Column:
        """Compute per-class margins as a sparse dot product over distinct, in-vocabulary ``ngrams``."""
        weights = _large_literal(self.weights, "map<string, array<double>>")
        return F.aggregate(
            ngrams,
            _large_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: F.zip_with(
                acc, weights[ngram], lambda total, weight: total + weight
            ),
        )


def train_license_model(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] | None = None,
    background_docs: int = 2000,
) -> LicenseModel:
    """Train a classifier on ``notices``, using background text from ``docs`` as negative examples.

    ``notices`` holds (family, text) pairs and defaults to the known notices. The unknown class is
    trained on one paragraph from each of at most ``background_docs`` documents, excluding
    paragraphs that contain a notice. Empty input still produces a model.
    """
    spark = docs.sparkSession
    notices = known_notices() if notices is None else notices
    classes = [UNKNOWN, *sorted({family for family, _ in notices})]
    templates, vocabulary = {}, set()
    tokenized = _table(spark, notices).select(
        "family", _tokenize(F.col("text")).alias("words")
    )
    for family, words, bigrams in tokenized.select(
        "*", _bigrams(F.col("words"))
    ).collect():
        templates.setdefault(family, []).append(sorted(set(bigrams)))
        vocabulary.update(words, bigrams)
    # Map lookups are linear scans, so put short words first because they are the most frequent.
    vocabulary = sorted(vocabulary, key=lambda ngram: (len(ngram), ngram))

    all_templates = _large_literal(sum(templates.values(), []), "array<array<string>>")
    background = _sample_background_paragraphs(docs, background_docs).filter(
        _notice_similarity(F.col("text"), all_templates) < MIN_SIMILARITY
    )
    seed_examples = _table(
        spark, [*notices, *((UNKNOWN, text) for text in hard_negatives())]
    )
    examples = materialize(
        _build_training_examples(seed_examples, materialize(background)).select(
            (F.array_position(F.lit(classes), F.col("family")) - 1)
            .cast("int")
            .alias("label"),
            _extract_ngrams(F.col("text"), vocabulary).alias("grams"),
            "held_out",
        )
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=2e-5, standardization=False, maxIter=60
    ).fit(
        vectorizer.transform(
            examples.filter("NOT held_out").repartition(_TRAINING_TASKS)
        )
    )
    weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
    model = LicenseModel(
        classes, lr_model.interceptVector.toArray().tolist(), weights, templates
    )
    return _calibrate_model(model, examples.filter("held_out"))


def _sample_background_paragraphs(docs: DataFrame, sample_size: int) -> DataFrame:
    sampled_ids = bounded_sample(docs.select("doc_id").distinct(), sample_size)
    paragraph = bind_once(
        _split_paragraphs(),
        lambda paragraphs: paragraphs[F.pmod(F.hash("doc_id"), F.size(paragraphs))],
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return (
        sampled_docs.groupBy("doc_id")
        .agg(F.min(paragraph).alias("text"))
        .select("text")
    )


def _build_training_examples(
    seed_examples: DataFrame, background: DataFrame
) -> DataFrame:
    """Augment the seed examples with prefixes and context, and add background text labeled unknown."""
    variant = F.col("variant")
    variant_hash = F.hash("text", variant)
    context_bucket = F.pmod(F.hash("text"), F.lit(_NUM_CONTEXTS)).alias("lot")
    contexts = background.groupBy(context_bucket).agg(F.min("text").alias("context"))
    prefix = F.when(
        variant > 0,
        F.lit(NOTICE_PREFIXES)[F.pmod(variant_hash, F.lit(len(NOTICE_PREFIXES)))],
    )
    augmented = (
        seed_examples.withColumn(
            "variant", F.explode(F.sequence(F.lit(0), F.lit(_NUM_VARIANTS - 1)))
        )
        .withColumn(
            "lot",
            F.when(
                variant >= _NUM_VARIANTS // 2,
                F.pmod(variant_hash, F.lit(_NUM_CONTEXTS)),
            ),
        )
        .join(F.broadcast(contexts), "lot", "left")
        .select(
            "family",
            F.concat_ws(" ", prefix, "text", "context").alias("text"),
            "variant",
        )
    )
    negatives = background.select(
        F.lit(UNKNOWN).alias("family"), "text", F.lit(1).alias("variant")
    )
    return augmented.union(negatives).withColumn(
        "held_out",
        (variant > 0) & (hash_to_unit_interval("text") < _CALIBRATION_FRACTION),
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Calibrate ``model`` with the temperature and unknown-class bias that minimize held-out log loss."""
    adjusted_margins = F.expr(
        "transform(margins, (margin, k) -> margin / temperature + if(k = 0, shift, 0))"
    )
    temperature, unknown_bias, _ = (
        held_out.select("label", model.margins(F.col("grams")).alias("margins"))
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("shift", F.explode(F.lit(_UNKNOWN_CLASS_BIASES)))
        .groupBy("temperature", "shift")
        .agg(
            F.sum(
                -F.log(_softmax(adjusted_margins)[F.col("label")] + math.ulp(0))
            ).alias("loss")
        )
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    return replace(
        model,
        intercepts=[
            value / temperature + unknown_bias * (k == 0)
            for k, value in enumerate(model.intercepts)
        ],
        weights={
            ngram: [value / temperature for value in row]
            for ngram, row in model.weights.items()
        },
    )


def _split_paragraphs() -> Column:
    return F.split(text_or_empty(), _PARAGRAPH_BREAK)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    pairs = F.zip_with(
        words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _extract_ngrams(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct unigrams and bigrams of ``text`` that are in ``vocabulary``."""
    ngrams = bind_once(_tokenize(text), lambda words: F.concat(words, _bigrams(words)))
    return F.array_distinct(
        F.filter(ngrams, lambda ngram: ngram.isin(list(vocabulary)))
    )


def _notice_similarity(text: Column, notices: Column) -> Column:
    """Return the largest fraction of any one notice's bigrams that ``text`` contains."""
    return bind_once(
        bind_once(_tokenize(text), _bigrams),
        lambda text_bigrams: F.array_max(
            F.transform(
                notices,
                lambda notice: F.try_divide(
                    F.size(F.array_intersect(text_bigrams, notice)), F.size(notice)
                ),
            )
        ),
    )


def _softmax(margins: Column) -> Column:
    def stable_exp(values: Column) -> Column:
        return bind_once(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    def normalize(values: Column) -> Column:
        denominator = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return bind_once(
            denominator, lambda total: F.transform(values, lambda value: value / total)
        )

    return bind_once(bind_once(margins, stable_exp), normalize)


def _large_literal(value: list | dict, schema: str) -> Column:
    """Build a large literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _table(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    rows = [{"family": family, "text": text} for family, text in notices]
    return spark.range(1).select(
        F.inline(_large_literal(rows, "array<struct<family string, text string>>"))
    )
