"""Extract recurring complaint topics from negative reviews, by category and supplier."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import lower_case
from tillhouse.learning.wording import NEGATIONS, extract_ngrams
from tillhouse.models.staging import Shop, Source, read_shop
from tillhouse.operators import lookup, materialize, spread, union_all
from tillhouse.operators.components import connected_components

_MAX_PHRASE_WORDS = 3

# Minimum statistical significance and effect size of a phrase's association with negative reviews.
_MIN_Z_SCORE = 3.0
_MIN_ODDS_RATIO = 3.0

# A phrase is a fragment if a longer phrase accounts for at least this share of its occurrences.
_FRAGMENT_SHARE = 0.8

# Link a phrase to one that is the top-scoring phrase in over this share of its reviews, at a rate well above chance.
_COOCCURRENCE_SHARE = 0.5
_COOCCURRENCE_LIFT = 2.0
_COOCCURRENCE_Z_SCORE = 5.0


def review_complaint_topics(
    spark: SparkSession, source: Source, *, top: int = 12
) -> DataFrame:
    """Return the `top` complaint topics in reviews rated 2 or less, broken down by category and supplier.

    Phrases of up to three words that are over-represented in negative review bodies are grouped into a topic
    if they are variants of each other or frequently co-occur. Titles express sentiment rather than specific
    defects, so they can match a topic but supply no candidate phrases. Topics are ranked by review count.

    Returns one row per `topic`, `scope` ("shop", "category" or "supplier") and `scope_id` with a complaint.
    `complaints` counts the scope's negative reviews that mention the topic, `complaint_share` divides that
    by its `negative_reviews`, and `lift` is the ratio of that share to the shop-wide share. A lift well
    above 1 indicates a problem specific to that category or supplier.
    """
    shop = read_shop(spark, source)
    reviews = spread(shop.reviews.filter(F.isnotnull("rating"))).withColumn(
        "is_negative", F.col("rating") <= 2
    )
    review_count, negative_count = reviews.agg(
        F.count("*"), F.count_if("is_negative")
    ).first()
    phrases = materialize(
        _find_significant_phrases(reviews, negative_count / max(review_count, 1))
    )

    negative_reviews = reviews.filter("is_negative")
    text = F.concat_ws(".", "review_title", "review_body")
    ngrams = negative_reviews.select(
        "review_id",
        "product_id",
        F.explode_outer(_extract_phrases(text)).alias("phrase"),
    )
    mentions = materialize(lookup(ngrams, phrases, "phrase", "inner"))
    topics = materialize(_assign_topics(phrases, mentions, negative_count))
    tagged = materialize(
        lookup(mentions, topics, "id", "inner")
        .select("review_id", "product_id", "topic")
        .distinct()
    )

    sort_keys = [F.desc("count"), F.asc("topic")]
    top_topics = tagged.groupBy("topic").count().orderBy(*sort_keys).limit(top)
    top_topics = top_topics.withColumn(
        "topic_rank", F.row_number().over(Window.orderBy(*sort_keys))
    )
    topic_counts = _count_by_scope(
        tagged.join(F.broadcast(top_topics), "topic"),
        shop,
        "topic_rank",
        "topic",
        "count",
    )
    scope_totals = _count_by_scope(negative_reviews, shop).withColumnRenamed(
        "complaints", "negative_reviews"
    )
    share = F.col("complaints") / F.col("negative_reviews")
    return (
        lookup(
            topic_counts, scope_totals, ["scope", "scope_id"], "inner", nulls_match=True
        )
        .join(_scope_names(shop), ["scope", "scope_id"], "left")
        .select(
            "topic_rank",
            "topic",
            "scope",
            "scope_id",
            "scope_name",
            "complaints",
            "negative_reviews",
            share.alias("complaint_share"),
            (share * negative_count / F.col("count")).alias("lift"),
        )
    )


def _load_stop_words() -> list[str]:
    return sorted({*StopWordsRemover.loadDefaultStopWords("english"), *NEGATIONS})


def _extract_phrases(text: Column, max_words: int = _MAX_PHRASE_WORDS) -> Column:
    """Return the distinct n-grams of up to `max_words` words in `text`."""

    def get_distinct_ngrams(normalized: Column) -> Column:
        return F.array_distinct(
            F.concat(*(extract_ngrams(normalized, n) for n in range(1, max_words + 1)))
        )

    # Transforming a single-element array normalizes the text once instead of once per n-gram length.
    return F.transform(
        F.array(F.regexp_replace(lower_case(text), r"\h+", " ")), get_distinct_ngrams
    )[0]


def _find_significant_phrases(reviews: DataFrame, base_rate: float) -> DataFrame:
    """Return the phrases that are over-represented in negative review bodies.

    Each has an `id`, a negative review count (`uses`) and a ranking score (`strength`).
    A phrase can't end with a stop word, or start with one other than a negation.
    """
    stop_words = _load_stop_words()
    expected = F.col("reviews") * base_rate
    z_score = F.try_divide(F.col("uses") - expected, F.sqrt(expected * (1 - base_rate)))
    odds_ratio = F.try_divide(
        F.col("uses") * (1 - base_rate),
        (F.col("reviews") - F.col("uses") + 1) * base_rate,
    )
    strength = F.struct(
        z_score.alias("z_score"), F.length("phrase").alias("length"), "phrase"
    )
    return (
        reviews.select(
            "is_negative",
            F.explode_outer(_extract_phrases(F.col("review_body"))).alias("phrase"),
        )
        .filter(
            ~F.substring_index("phrase", " ", 1).isin(
                [word for word in stop_words if word not in NEGATIONS]
            )
        )
        .filter(~F.substring_index("phrase", " ", -1).isin(stop_words))
        .groupBy("phrase")
        .agg(F.count("*").alias("reviews"), F.count_if("is_negative").alias("uses"))
        .filter((z_score >= _MIN_Z_SCORE) & (odds_ratio >= _MIN_ODDS_RATIO))
        .select(
            "phrase",
            F.xxhash64("phrase").alias("id"),
            "uses",
            strength.alias("strength"),
        )
    )


def _assign_topics(
    phrases: DataFrame, mentions: DataFrame, negative_count: int
) -> DataFrame:
    """Map each phrase `id` to a `topic`: the top-scoring non-fragment phrase in its connected component."""
    subphrases = phrases.withColumn(
        "part", F.explode(_extract_phrases(F.col("phrase"), _MAX_PHRASE_WORDS - 1))
    )
    part_lookup = phrases.toDF("part", "part_id", "part_uses", "part_strength")
    matches = materialize(
        lookup(
            subphrases.filter(F.col("part") != F.col("phrase")),
            part_lookup,
            "part",
            "inner",
        )
    )
    fragments = matches.filter(
        F.col("uses") >= _FRAGMENT_SHARE * F.col("part_uses")
    ).select("id", "part_id")
    # Link a variant only to its top-scoring subphrase; otherwise "cheap and flimsy" would merge two topics.
    variants = (
        matches.filter("part_strength > strength")
        .groupBy("id")
        .agg(F.max_by("part_id", "part_strength"))
    )
    # Link "lid came loose" and "strap came loose" by suffix, even if "never came loose" makes that suffix neutral.
    suffix = F.substring_index("phrase", " ", -2)
    suffixes = phrases.filter(
        ~F.substring_index(suffix, " ", 1).isin(_load_stop_words())
    ).select("id", F.xxhash64(suffix))
    other_edges = (
        _find_cooccurring_phrases(mentions, negative_count)
        .union(suffixes)
        .join(variants, "id", "left_anti")
    )

    components = connected_components(
        union_all(edges.toDF("a", "b") for edges in (fragments, variants, other_edges))
    )
    members = phrases.join(components.toDF("id", "theme"), "id", "left").withColumn(
        "theme", F.coalesce("theme", "id")
    )
    non_fragments = members.join(
        fragments.select(F.col("part_id").alias("id")), "id", "left_anti"
    )
    topic_labels = non_fragments.groupBy("theme").agg(
        F.max("strength")["phrase"].alias("topic")
    )
    return lookup(members, topic_labels, "theme").select("id", "topic")


def _find_cooccurring_phrases(mentions: DataFrame, negative_count: int) -> DataFrame:
    """Pair each phrase with the phrase that scores highest in most of its reviews, if well above chance.

    Pairing only with each review's top phrase avoids a quadratic number of pairs for long reviews.
    """
    top_phrases = mentions.groupBy("review_id").agg(
        F.max_by(F.struct("id", "uses"), "strength").alias("lead")
    )
    expected = F.col("uses") * F.col("lead.uses") / max(negative_count, 1)
    return (
        mentions.join(top_phrases, "review_id")
        .groupBy("id", "uses", "lead")
        .count()
        .filter(F.col("count") > _COOCCURRENCE_SHARE * F.col("uses"))
        .filter(F.col("count") >= _COOCCURRENCE_LIFT * expected)
        .filter(F.col("count") >= expected + _COOCCURRENCE_Z_SCORE * F.sqrt(expected))
        .select("id", F.col("lead.id").alias("lead_id"))
    )


def _count_by_scope(reviews: DataFrame, shop: Shop, *group_cols: str) -> DataFrame:
    scope_expr = "stack(3, 'shop', bigint(NULL), 'category', category_id, 'supplier', supplier_id) AS (scope, scope_id)"
    return (
        reviews.groupBy("product_id", *group_cols)
        .agg(F.count("*").alias("reviews"))
        .join(shop.products, "product_id", "left")
        .selectExpr(*group_cols, "reviews", scope_expr)
        .groupBy(*group_cols, "scope", "scope_id")
        .agg(F.sum("reviews").alias("complaints"))
    )


def _scope_names(shop: Shop) -> DataFrame:
    categories = shop.categories.select(
        F.lit("category"), "category_id", "category_name"
    )
    suppliers = shop.suppliers.select(F.lit("supplier"), "supplier_id", "supplier_name")
    return categories.union(suppliers).toDF("scope", "scope_id", "scope_name")
