"""Classify English, Spanish and French notice sentences by cause.

A multinomial logistic regression over unigrams, stems and bigrams is trained on two sources.
Hand-labelled notices have the highest weight. Distinct sentences from the input notices are weakly
labelled with seed words and given a low weight, so that the model also learns local wording.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from lanewatch.models.features import warn_if_not_converged
from lanewatch.runtime import checkpoint

OTHER = "other"

# Seed words for each cause, without accents. "*" matches any suffix.
SEED_WORDS = {
    "weather": """ice, icy, snow*, storm*, flood*, high water, fog*, wind, winds, rain, heat,
        weather, hielo, nieve, tormenta*, inundacion*, niebla, lluvia*, verglas, neige, tempete*,
        inondation*""",
    "equipment": """scanner*, x ray*, outage*, power, computer*, reader*, camera*, broken,
        malfunction*, equipment, escaner*, falla*, apagon*, panne*, lecteur*""",
    "event": """fair, festival*, parade*, holiday*, concert*, marathon*, protest*, feria*, desfile*,
        fiesta*, manifestacion*, foire*, defile*, fete*, manifestation*""",
    "road_works": """construction, roadwork*, road work*, works, resurfac*, repav*, paving,
        repaint*, restrip*, detour*, obras, construccion, desvio*, travaux, refection,
        deviation*""",
    "restriction": """axle*, oversize*, overweight, loads, permit*, prohibit*, restrict*, hazardous,
        ejes, sobrepeso, prohibid*, essieu*, interdi*""",
    "staffing": "staff*, understaff*, officers, strike, personal, huelga, effectif*, greve*",
}

# Sample weights for sentences with and without a seed word match. Hand labels have weight 1.
SEEDED_WEIGHT = 0.2
UNSEEDED_WEIGHT = 0.02

# Out-of-vocabulary text gives near-uniform probabilities, so predict OTHER below this threshold.
MIN_PROBABILITY = 1 / 3

_SENTENCE_BOUNDARY_PATTERN = r"(?U)(?<=[.!?])\s+|[\r\n]+"
_ACCENTED = "áàâäçéèêëíîïñóôöúùûü"
_PLAIN = "aaaaceeeeiiinooouuuu"
_STEM_LENGTH = 5
_NUM_FEATURES = 2**14


def tokenize_sentences(notice: Column | str) -> Column:
    """Split a notice into lower-case sentences without accents, digits or punctuation."""
    parts = split(
        translate(lower(notice), _ACCENTED, _PLAIN), _SENTENCE_BOUNDARY_PATTERN
    )
    normalized = transform(
        parts, lambda part: trim(regexp_replace(part, r"\P{L}+", " "))
    )
    return array_remove(normalized, "")


def _with_features(df: DataFrame) -> DataFrame:
    words = split(coalesce("sentence", lit("")), " ")
    stems = transform(words, lambda word: substring(word, 1, _STEM_LENGTH))
    bigrams = zip_with(
        words, array_prepend(words, ""), lambda b, a: concat_ws(" ", a, b)
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(df.withColumn("terms", concat(words, stems, bigrams)))


def _match_seed_causes(seed_words: Mapping[str, str]) -> Column:
    def matches_any(words: str) -> Column:
        pattern = "|".join(
            word.strip().replace("*", r"\w*") for word in words.split(",")
        )
        return col("sentence").rlike(rf"\b(?:{pattern})\b")

    causes = (when(matches_any(words), cause) for cause, words in seed_words.items())
    return array_compact(array(*causes))


def _build_training_examples(
    notices: DataFrame, labelled: DataFrame | None, seed_words: Mapping[str, str]
) -> DataFrame:
    """Return distinct pairs of ``sentence`` and ``cause``, each with a sample ``weight``.

    Labels apply to whole notices, so a sentence's weight is split evenly among its notice's causes.
    """
    sentence = explode(tokenize_sentences("notice")).alias("sentence")
    causes = col("causes")
    examples = (
        notices.select(sentence)
        .distinct()
        .withColumn("causes", _match_seed_causes(seed_words))
        .withColumn(
            "weight", when(size(causes) > 0, SEEDED_WEIGHT).otherwise(UNSEEDED_WEIGHT)
        )
    )
    if labelled is not None:
        known_causes = array_intersect(lit(list(seed_words)), causes)
        has_valid_label = (array_size(known_causes) > 0) | (array_size(causes) == 0)
        hand_labelled = (
            labelled.filter(has_valid_label)
            .select(sentence, known_causes.alias("causes"))
            .distinct()
        )
        examples = examples.union(hand_labelled.withColumn("weight", lit(1.0)))
    cause_weight = col("weight") / greatest(size(causes), lit(1))
    return (
        examples.select(
            "sentence",
            cause_weight.alias("share"),
            explode_outer(causes).alias("cause"),
        )
        .groupBy("sentence", coalesce("cause", lit(OTHER)).alias("cause"))
        .agg(F.sum("share").alias("weight"))
    )


class SentenceClassifier:
    """Cause classifier trained on the ``notice`` text in ``notices`` and, optionally, ``labelled``.

    In ``labelled``, an empty ``causes`` array means no cause. A null array, or one with only causes
    missing from ``seed_words``, is treated as unlabelled. If the training data has a single class,
    that class is predicted for every sentence.
    """

    def __init__(
        self,
        notices: DataFrame,
        labelled: DataFrame | None = None,
        seed_words: Mapping[str, str] = SEED_WORDS,
    ) -> None:
        examples = checkpoint(_build_training_examples(notices, labelled, seed_words))
        self._causes = sorted(examples.agg(collect_set("cause")).first()[0]) or [OTHER]
        self._model = None
        if len(self._causes) > 1:
            label = array_position(lit(self._causes), col("cause")) - 1.0
            regression = LogisticRegression(
                weightCol="weight",
                fitIntercept=False,
                standardization=False,
                regParam=1e-3,
                tol=1e-4,
                maxIter=200,
            )
            self._model = regression.fit(
                _with_features(examples).withColumn("label", label)
            )
            warn_if_not_converged(regression, self._model.summary.totalIterations)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``cause`` of each ``sentence``, or ``other`` if confidence is low."""
        if self._model is None:
            scored = df.withColumn("prediction", lit(0))
            confidence = lit(1.0)
        else:
            scored = self._model.transform(_with_features(df))
            confidence = array_max(vector_to_array(col("probability")))
        predicted_cause = get(lit(self._causes), col("prediction").cast("int"))
        is_confident = col("sentence").isNotNull() & (confidence >= MIN_PROBABILITY)
        return scored.select(
            *df.columns,
            when(is_confident, predicted_cause).otherwise(OTHER).alias("cause"),
        )
