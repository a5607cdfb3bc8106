"""Extract the main text of web pages by inferring each host's template (based on Arasu and Garcia-Molina, 2003).

1. A token's *occurrence vector* holds its count on each page of a host. Tokens generated by the same
   part of a template have the same vector, and so form an *equivalence class*.
2. A class is valid if its tokens keep their order and it nests with the others on nearly all pages.
3. The valid classes make up the template. Its boilerplate text is dropped; the variable parts of its
   fixed containers are the *slots*, and the first slot with substantial distinct text holds the article.

Vectors are represented by sums of hashes, so every step is an aggregation that Spark can partially
compute map-side. No step collects a host's pages in one place, and no sampling is used.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.llm.page_layout import PageLayout, ClassMembership, SlotStats
from waitline.llm.tasks import map_rows, text_or_empty
from waitline.operators.partitioning import salted_left_join
from waitline.sources.scratch import stage_to_parquet

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_MIN_VALID_SHARE = 0.9
_MAX_BROADCAST_CHARS = 32 * 1024 * 1024


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text``, its ``n_chars`` and ``by_template`` for each input row.

    Blocks are joined with newlines. A class must contain markup and occur on at least ``min_pages``
    pages and ``min_share`` of its host's pages, which also bounds a template's size. A page that
    matches no template falls back to single-page extraction, and ``by_template`` is false.

    Null or empty ``html`` produces an empty text. Pages without a parseable ``url`` are treated as one host.
    Ids may be null or duplicated; every row is returned.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        text_or_empty("html").alias("html"),
        F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias("host"),
    )
    non_empty_pages = pages.filter("html <> ''")
    members = stage_to_parquet(
        _find_equivalence_classes(non_empty_pages, min_pages, min_share)
    )
    template_stats = stage_to_parquet(_compute_template_stats(non_empty_pages, members))
    valid_classes = template_stats.filter(
        f"NOT is_slot AND n_commonest >= {_MIN_VALID_SHARE} * n_pages"
    )
    valid_members = members.join(
        valid_classes.selectExpr("host", "key AS group"), ["host", "group"]
    ).select(*members.columns)
    frequent_slots = template_stats.filter(f"is_slot AND n_pages >= {min_pages}")
    slots = frequent_slots.selectExpr(
        "host", "key", "weight", "n_values / n_pages AS novelty"
    )
    templates = _serialize_by_host(valid_members, "members").join(
        _serialize_by_host(slots, "slots"), "host", "left"
    )

    def extract_text(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html, members_json, slots_json in rows:
            text, by_template = PageLayout(html).main_text(
                _deserialize_entries(members_json, ClassMembership),
                _deserialize_entries(slots_json, SlotStats),
            )
            yield page_id, url, text, len(text), by_template

    return map_rows(
        _join_templates(pages, templates).select(
            "page_id", "url", "html", "members", "slots"
        ),
        extract_text,
        "page_id bigint, url string, text string, n_chars bigint, by_template boolean",
    )


def _find_equivalence_classes(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Per ``host``, return each ``token`` of a frequent class, its ``group``, and whether its count is ``fixed``.

    A token that always occurs k times acts as k tokens that each occur once, so it is grouped by presence only.
    """

    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, page_hash, html in rows:
            counts = Counter(PageLayout(html).tokens)
            yield host, page_hash, list(counts), list(counts.values())

    token_counts = map_rows(
        pages.select("host", F.xxhash64("page_id", "url", "html"), "html"),
        count_tokens,
        "host string, page bigint, token array<bigint>, n array<int>",
    )
    occurrence_vectors = (
        token_counts.select("host", "page", F.inline(F.arrays_zip("token", "n")))
        .groupBy("host", "token")
        .agg(
            F.count("*").alias("support"),
            F.expr("min(n) = max(n) AS fixed"),
            F.expr(
                "xxhash64(bit_xor(xxhash64(page, n)), sum(hash(page, n))) AS by_count"
            ),
            F.expr(
                "xxhash64(bit_xor(xxhash64(page, 1)), sum(hash(page, 1))) AS by_presence"
            ),
        )
        .filter(F.col("support") >= min_pages)
    )
    classes = stage_to_parquet(
        occurrence_vectors.groupBy(
            "host", "support", F.expr("if(fixed, by_presence, by_count) AS group")
        )
        .agg(
            F.collect_list(F.struct("token", "fixed")).alias("tokens"),
            F.expr("max(token) > 0 AS has_markup"),
        )
        .filter("has_markup")
    )
    # Every page contains the root element's tokens, so the maximum support equals the host's page count.
    host_page_counts = classes.groupBy("host").agg(F.max("support").alias("n_pages"))
    frequent_classes = classes.join(host_page_counts, "host").filter(
        F.col("support") >= min_share * F.col("n_pages")
    )
    return frequent_classes.select("host", "group", F.inline("tokens")).select(
        "host", "token", "group", "fixed"
    )


def _compute_template_stats(pages: DataFrame, members: DataFrame) -> DataFrame:
    """Per host and class or slot (``key``), count pages, distinct values and pages with the most common value.

    A class's value is the order of its tokens, or null on a page where it is invalid. A slot's value is its text.
    """

    def emit_observations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, html, members_json in rows:
            if host_members := _deserialize_entries(members_json, ClassMembership):
                layout = PageLayout(html)
                yield from (
                    (host, False, group, order, 0.0)
                    for group, order in layout.class_orders(host_members).items()
                )
                yield from (
                    (host, True, *slot) for slot in layout.slot_texts(host_members)
                )

    observations = map_rows(
        _join_templates(pages, _serialize_by_host(members, "members")).select(
            "host", "html", "members"
        ),
        emit_observations,
        "host string, is_slot boolean, key bigint, value bigint, weight double",
    )
    return (
        observations.groupBy("host", "is_slot", "key", "value")
        .agg(F.count("*").alias("n"), F.ceil(F.max("weight")).alias("weight"))
        .groupBy("host", "is_slot", "key")
        .agg(
            F.sum("n").alias("n_pages"),
            F.count("*").alias("n_values"),
            F.expr("max(if(value IS NULL, 0, n)) AS n_commonest"),
            F.sum("weight").alias("weight"),
        )
    )


def _serialize_by_host(entries: DataFrame, name: str) -> DataFrame:
    """Serialize each host's entries as one JSON string, so a worker can decode it once rather than once per page."""
    entry = F.struct(*(column for column in entries.columns if column != "host"))
    return entries.groupBy("host").agg(F.to_json(F.collect_list(entry)).alias(name))


@lru_cache(maxsize=512)
def _deserialize_entries[Entry](
    entries: str | None, kind: Callable[..., Entry]
) -> dict[int, Entry]:
    """Parse the JSON from :func:`_serialize_by_host` into a dict keyed by each entry's first field."""
    rows = (entry.values() for entry in json.loads(entries or "[]"))
    return {key: kind(*fields) for key, *fields in rows}


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Left-join templates to pages: broadcast them if their total size is small, otherwise salt to avoid host skew."""
    templates = stage_to_parquet(templates)
    total_chars = (
        templates.agg(F.sum(F.length(F.concat_ws("", *templates.columns)))).first()[0]
        or 0
    )
    if total_chars <= _MAX_BROADCAST_CHARS:
        return pages.join(F.broadcast(templates), "host", "left")
    return salted_left_join(pages, templates, "host", scatter_by=["page_id", "url"])
