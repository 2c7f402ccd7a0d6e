"""Track topics, each defined by a list of keywords, in post titles and comment bodies."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions import calendar
from threadmood.operators import tallies
from threadmood.scaling.scratch import materialize
from threadmood.scaling.sizes import collect_if_small
from threadmood.scaling.skew import lookup_join

# Up to this many keyword rows are matched with built-in Spark functions. Longer lists use one
# Aho-Corasick automaton per AUTOMATON_BYTES of keywords; each requires a pass over the texts.
MAX_INLINE_KEYWORDS = 500
AUTOMATON_BYTES = 4 << 20
# Maximum keyword prefix length used to prefilter rows before matching the full keywords.
_ANCHOR_LENGTH = 8


def find_topic_mentions(
    df: DataFrame,
    keywords: DataFrame,
    key: str,
    text: str,
    max_inline: int = MAX_INLINE_KEYWORDS,
) -> DataFrame:
    """Return one row per input row and topic mentioned in its ``text``, with ``keywords_matched``.

    All columns of ``keywords`` except ``keyword`` identify the topic and are added to the output.
    Keywords match as case-insensitive literal substrings; empty and duplicate ones are ignored.
    """
    topic_columns = keywords.drop("keyword").columns
    normalized = keywords.filter(F.col("keyword") != "").withColumn(
        "keyword", F.lower("keyword")
    )
    local_keywords = collect_if_small(normalized, max_inline)
    if local_keywords is None:
        matches = _match_with_aho_corasick(
            df, materialize(normalized.distinct(), "keywords"), key, text
        )
        return lookup_join(df, matches, key, "inner", spread_by=text)
    if not local_keywords:
        types = dict(keywords.drop("keyword").dtypes, keywords_matched="int")
        return df.limit(0).withColumns(
            {name: F.lit(None).cast(types[name]) for name in types}
        )

    keywords_by_topic = defaultdict(set)
    for row in local_keywords.to_pylist():
        keywords_by_topic[tuple(row[name] for name in topic_columns)].add(
            row["keyword"]
        )
    lower_text = F.col("folded_text")
    matches = [
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(topic_columns, topic_values)
            ),
            F.size(
                F.filter(F.lit(sorted(words)), lambda word: lower_text.contains(word))
            ).alias("keywords_matched"),
        )
        for topic_values, words in keywords_by_topic.items()
    ]
    prefix_regex = _build_trie_regex(
        {word[:_ANCHOR_LENGTH] for word in local_keywords["keyword"].to_pylist()}
    )
    candidates = df.withColumn("folded_text", F.lower(text)).filter(
        lower_text.rlike(prefix_regex)
    )
    per_topic = candidates.select(*df.columns, F.inline(F.array(*matches)))
    return per_topic.filter(F.col("keywords_matched") > 0)


def _build_trie_regex(words: Iterable[str]) -> str:
    """Build a regex matching any of the words, nested as a trie so shared prefixes are tried once."""
    suffixes_by_char = defaultdict(list)
    for word in sorted(words):
        if not word:
            return ""
        suffixes_by_char[word[0]].append(word[1:])
    branches = [
        rf"\x{{{ord(char):x}}}{_build_trie_regex(suffixes)}"
        for char, suffixes in suffixes_by_char.items()
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _match_with_aho_corasick(
    df: DataFrame, keywords: DataFrame, key: str, text: str
) -> DataFrame:
    """Count the distinct keywords found in ``text`` per ``key`` and topic."""
    words = keywords.select("keyword").distinct()
    num_shards = (
        words.agg(F.sum(F.octet_length("keyword"))).first()[0] // AUTOMATON_BYTES + 1
    )
    shards = (
        words.filter(F.pmod(F.hash("keyword"), F.lit(num_shards)) == i)
        for i in range(num_shards)
    )
    match_columns = (
        F.explode(_build_keyword_matcher(shard)(F.lower(text))).alias("keyword")
        for shard in shards
    )
    matches = materialize(
        reduce(DataFrame.union, (df.select(key, column) for column in match_columns)),
        "found",
    )
    per_topic = lookup_join(matches, keywords, "keyword", "inner", spread_by=key)
    return per_topic.groupBy(key, *keywords.drop("keyword").columns).agg(
        F.count_distinct("keyword").cast("int").alias("keywords_matched")
    )


def _build_keyword_matcher(words: DataFrame) -> Callable[[Column], Column]:
    """Build an Arrow UDF that finds the distinct keywords in a text using Aho-Corasick."""
    broadcast_words = words.sparkSession.sparkContext.broadcast(
        words.toArrow()["keyword"].to_pylist()
    )

    @F.arrow_udf("array<string>")
    def match_keywords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for word in broadcast_words.value:
            automaton.add_word(word, word)
        automaton.make_automaton()
        for texts in map(pa.Array.to_pylist, batches):
            batch_matches = (
                automaton.iter(text) if text and automaton else () for text in texts
            )
            yield pa.array(
                ({word for _, word in matches} for matches in batch_matches),
                pa.list_(pa.string()),
            )

    return match_keywords


def discover_communities(
    keywords: DataFrame, entries: DataFrame, communities: DataFrame
) -> DataFrame:
    """Rank communities in the listings, registered or not, by matching post count per topic."""
    post_key = F.struct(
        F.lower("subreddit").alias("subreddit_name"), F.lower("id").alias("post_id")
    )
    posts = entries.select(post_key.alias("post"), "title", "selftext")
    texts = posts.select("post", F.explode(F.array("title", "selftext")).alias("text"))
    mentions = find_topic_mentions(
        texts, keywords.select("topic", "keyword"), "post", "text"
    )

    def count_posts(df: DataFrame, count_column: str, *keys: str) -> DataFrame:
        distinct_posts = df.select(*keys, "post.*").distinct()
        return distinct_posts.groupBy(*keys, "subreddit_name").agg(
            F.count("*").alias(count_column)
        )

    matched = materialize(count_posts(mentions, "posts_matched", "topic"), "matched")
    listed = count_posts(posts, "posts_listed")
    # Rank only each topic's distinct counts, so the window stays small even with many communities.
    histogram = matched.groupBy("topic", "posts_matched").count()
    running_total = F.sum("count").over(
        Window.partitionBy("topic").orderBy(F.desc("posts_matched"))
    )
    ranks = histogram.withColumn(
        "topic_rank", (running_total - F.col("count") + 1).cast("int")
    )
    registered = communities.select(F.col("name").alias("subreddit_name"), "name")
    return (
        lookup_join(
            matched,
            ranks,
            ["topic", "posts_matched"],
            "inner",
            spread_by="subreddit_name",
        )
        .join(listed, "subreddit_name")
        .join(registered, "subreddit_name", "left")
        .select(
            "topic",
            "subreddit_name",
            "posts_listed",
            "posts_matched",
            tallies.percent("posts_matched", "posts_listed").alias("pct_matched"),
            "topic_rank",
            F.isnotnull("name").alias("is_registered"),
        )
    )


def keyword_posts(
    keywords: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return posts whose title mentions a topic, with their labelled comments' count and means."""
    mentions = find_topic_mentions(
        posts, keywords.select("topic", "keyword"), "post_id", "title"
    )
    return mentions.join(tallies.tally(comments, "post_id"), "post_id", "left").select(
        "topic",
        "post_id",
        "subreddit_name",
        "keywords_matched",
        F.coalesce("comments_count", F.lit(0)).alias("num_comments"),
        *tallies.mean_score_columns(["positive", "negative"]),
    )


def compute_topic_trend(
    keywords: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compute weekly mean scores of labelled comments mentioning each topic, across communities."""
    topic_keywords = keywords.select("topic", "keyword")
    mentions = find_topic_mentions(
        tallies.filter_labelled(comments), topic_keywords, "comment_id", "body"
    )
    week = calendar.bucket_start("created_datetime", "week")
    per_community = tallies.by_community(
        posts, mentions, topic=F.col("topic"), week=week
    )
    communities_count = F.count("*").alias("communities_count")
    return tallies.merge(
        per_community, "topic", "week", extra=[communities_count]
    ).select(
        "topic",
        calendar.bucket_label("week", "week").alias("week"),
        "comments_count",
        "communities_count",
        *tallies.mean_score_columns(),
    )


def compute_event_impact(
    keywords: DataFrame, comments: DataFrame, days: int = 7
) -> DataFrame:
    """Compare mention counts and mean scores in the ``days`` before and after a topic's first event.

    A comment created exactly at the event time counts as after.
    """
    events = (
        keywords.groupBy("topic").agg(F.min("event_time").alias("event_time")).dropna()
    )
    window_start = calendar.add_seconds("event_time", -days * calendar.DAY)
    window_end = calendar.add_seconds("event_time", days * calendar.DAY)
    created = F.col("created_datetime")
    # Skip comments outside the overall event time range at scan time, before any text matching.
    in_range = (created >= events.agg(F.min(window_start)).scalar()) & (
        created < events.agg(F.max(window_end)).scalar()
    )
    event_keywords = keywords.select("topic", "keyword").join(events, "topic")
    mentions = find_topic_mentions(
        tallies.filter_labelled(comments).filter(in_range),
        event_keywords,
        "comment_id",
        "body",
    )
    periods = {
        "before": (created >= window_start) & (created < F.col("event_time")),
        "after": (created >= F.col("event_time")) & (created < window_end),
    }
    counts = {
        f"comments_{period}": F.count_if(in_period)
        for period, in_period in periods.items()
    }
    means = {
        f"{label}_{period}": F.avg(F.when(in_period, F.col(f"{label}_score")))
        for label in ("positive", "negative")
        for period, in_period in periods.items()
    }
    impact = mentions.groupBy("topic").agg(
        *(expr.alias(name) for name, expr in (counts | means).items())
    )
    return events.join(impact, "topic", "left").select(
        "topic", "event_time", *map(tallies.or_zero, counts), *means
    )
