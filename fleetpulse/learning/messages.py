"""Message models: intent classification and clustering of off-topic questions."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)

from fleetpulse.functions.text import concat_ordered
from fleetpulse.learning.training import predict_probability
from fleetpulse.operators.questions import (
    DEVICE_ID_PATTERN,
    DEVICE_INTENT,
    UNKNOWN_INTENT,
    classify_intent,
    filter_valid_questions,
)
from fleetpulse.scale.components import connected_components
from fleetpulse.scale.ranking import add_global_row_number, top_k
from fleetpulse.scale.skew import join_dimension
from fleetpulse.sources.workspace import materialize

HASHED_FEATURES = 2**15

NO_THEME = -1

# Co-occurrence window: the maximum distance, in content words, for linking two words in a phrase.
PHRASE_WINDOW_WORDS = 4

# Indonesian and English greetings, courtesies and function words, which carry no topic signal.
STOP_WORDS = """
    halo hai pagi siang sore malam kak min permisi maaf mengganggu penting segera tolong mohon
    terima kasih ditunggu kabarnya dong ya ada apa apakah bisa dan dari dengan di ini itu ke lagi
    mau saya sudah tidak untuk yang
    hello hi please thanks a about an and are can do for how i in is it me my of on the to what you
""".split()


def predict_intent(questions: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict the intent of every valid question, training on the labels that are not held out.

    Keyword rules miss "is it down?" and wrongly match "status of my job application". The model
    uses unigrams and bigrams to estimate the ``probability`` that a message asks for device status.
    """
    classified = classify_intent(filter_valid_questions(questions)).withColumn(
        "words", _tokenize("message")
    )
    bigrams = (
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> concat_ws(' ', a, b))"
    )
    features_df = classified.selectExpr(
        "question_id", "intent AS keyword_intent", f"concat(words, {bigrams}) AS terms"
    )
    hashing_tf = HashingTF(
        numFeatures=HASHED_FEATURES, binary=True, inputCol="terms", outputCol="tf"
    )
    normalizer = Normalizer(inputCol="tf", outputCol="features")
    features_df = normalizer.transform(hashing_tf.transform(features_df))
    train_labels = labels.filter("NOT held_out").select(
        "question_id", (col("intent_label") == DEVICE_INTENT).cast("int").alias("label")
    )
    train_df = features_df.join(train_labels, "question_id")
    scored = predict_probability(
        train_df, features_df, "probability", regularization=0.05
    )
    intent = when(col("probability") >= 0.5, DEVICE_INTENT).otherwise(UNKNOWN_INTENT)
    return scored.select(
        "question_id", "keyword_intent", intent.alias("intent"), "probability"
    )


def cluster_off_topic_questions(questions: DataFrame, n_keywords: int = 4) -> DataFrame:
    """Cluster questions unmatched by the keyword rules into a data-driven number of themes.

    Words that usually co-occur form a phrase, and a question's theme is the phrase that most of
    its recurring words belong to. Place names and typos co-occur with many phrases, so they are
    not merged into any. There is no minimum theme size or vocabulary limit.

    Each question gets its ``theme_id`` (1 is the largest), the theme's most frequent ``keywords``
    and the theme's size. Only questions with no words get ``NO_THEME``.
    """
    off_topic = classify_intent(filter_valid_questions(questions)).filter(
        col("intent") == UNKNOWN_INTENT
    )
    tokenized = (
        off_topic.select(
            "question_id", array_distinct(_tokenize("message")).alias("all")
        )
        .withColumn(
            "telling", array_except("all", split(lit(" ".join(STOP_WORDS)), " "))
        )
        .selectExpr("question_id", "if(size(telling) > 0, telling, all) AS words")
        .transform(materialize, "bags")
    )
    occurrences = tokenized.select("question_id", explode("words").alias("word"))
    vocabulary = materialize(
        _assign_phrases(
            tokenized, materialize(occurrences.groupBy("word").count(), "uses")
        ),
        "words",
    )
    # Weight each word by its log document frequency, scaled to an integer so that sums are exact.
    phrase_score = expr("sum(bigint(1000 * ln(count))) AS votes")
    best_phrases = (
        join_dimension(occurrences, vocabulary, ["word"])
        .groupBy("question_id", "phrase")
        .agg(phrase_score)
        .groupBy("question_id")
        .agg(F.max(struct("votes", "phrase"))["phrase"].alias("phrase"))
    )
    assignments = materialize(
        tokenized.join(best_phrases, "question_id", "left").fillna({"phrase": ""}),
        "themed",
    )
    keywords = (
        top_k(vocabulary, "phrase", [desc("count"), "word"], n_keywords, "rank")
        .groupBy("phrase")
        .agg(concat_ordered("rank", "word", " ").alias("keywords"))
    )
    theme_sizes = assignments.groupBy("phrase").agg(count("*").alias("theme_questions"))
    order_by = [isnull("keywords"), desc("theme_questions"), "phrase"]
    themes = add_global_row_number(
        theme_sizes.join(keywords, "phrase", "left"), order_by, "number"
    )
    return join_dimension(assignments.drop("words"), themes, ["phrase"]).selectExpr(
        "question_id",
        f"int(nvl2(keywords, number, {NO_THEME})) AS theme_id",
        "keywords",
        "theme_questions",
    )


def _tokenize(message_col: str) -> Column:
    """Split the full message into lowercase words, mapping all device ids to the same token."""
    masked = regexp_replace(lower(message_col), DEVICE_ID_PATTERN, " deviceid ")
    return regexp_extract_all(masked, lit(r"\p{L}+"), 0)


def _assign_phrases(tokenized: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Assign each ``word`` a ``phrase``, linking pairs that co-occur in most uses of each word."""
    pairs = (
        tokenized.select("words", posexplode("words").alias("at", "word"))
        .selectExpr(
            "word", f"explode(slice(words, at + 2, {PHRASE_WINDOW_WORDS})) AS near"
        )
        .groupBy(least("word", "near").alias("a"), greatest("word", "near").alias("b"))
        .agg(count("*").alias("together"))
        .transform(materialize, "pairs")
    )
    for join_key in ("a", "b"):
        with_counts = join_dimension(
            pairs, word_counts.withColumnRenamed("word", join_key), [join_key]
        )
        pairs = with_counts.filter("2 * together > count").drop("count")
    components = connected_components(pairs, "a").withColumnRenamed("node", "word")
    with_components = word_counts.join(components, "word", "left")
    return with_components.selectExpr("word", "count", "nvl(root, word) AS phrase")
