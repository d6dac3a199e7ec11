"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A token is an element or text block, qualified by its role (its DOM path). Its occurrence vector holds its count on each
page of the host, and tokens with equal vectors form an equivalence class. A large, frequent class most likely comes
from one part of a template rather than from chance. Such classes form a page's template if they are ordered and nested.
The remaining regions are content slots. Slots that only rotate through boilerplate texts are excluded, and the article
is the slot with most of the host's variable prose. Duplicate pages count once, since their article would otherwise be
misclassified as boilerplate.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cinderline.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from cinderline.llm.tables import read_table, ensure_parallelism, store
from cinderline.llm.url_filter import parse_url_parts
from cinderline.operators.joins import lookup, bloom_prefilter, with_join_hint
from cinderline.sources.scratch import drop_materialized

_PAGE_TOKEN = 0
_SUM_COLUMNS = ("pages", "vector", "place", "weight", "texts")
_TOKEN_SCHEMA = f"host string, token long, slot long, {', '.join(f'{name} long' for name in _SUM_COLUMNS)}"

# Below this page count, a class may be coincidental if its tokens are reordered or its text is in a repeating element.
_MIN_EVIDENCE_PAGES = 5
_BOILERPLATE_SHARE = 0.9
_TITLE_FACTOR = 3
_ARTICLE_FACTOR = 10


def _compute_slot_weights(blocks: list[Block]) -> dict[int, int]:
    """Return the mean prose length per container role, boosting containers that follow a title or are in an article."""
    prose_chars: Counter[Element] = Counter()
    blocks = [block for block in blocks if not block.furniture]
    titled = {
        block.element.container
        for title, block in pairwise(blocks)
        if title.element.tag == "h1" and title.prose
    }
    for block in blocks:
        prose_chars[block.element.container] += block.prose
    totals, instances = Counter(), Counter()
    for container, chars in prose_chars.items():
        factor = (_TITLE_FACTOR if container in titled else 1) * (
            _ARTICLE_FACTOR if container.article else 1
        )
        totals[container.role] += chars * factor
        instances[container.role] += 1
    return {role: total // instances[role] for role, total in totals.items()}


def _aggregate_token_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per host and token. Occurrence vectors are stored as random projections, which are additive.

    For a text token, `slot` is its container's role. For a container, `texts` is its number of text tokens. Each page
    is weighted by `times`; a negative value subtracts its contribution.
    """
    for batch in batches:
        sums = defaultdict(lambda: [0] * len(_SUM_COLUMNS))
        for host, html, times in zip(
            batch["host"].to_pylist(),
            batch["html"],
            batch["times"].to_pylist(),
            strict=True,
        ):
            page, page_hash = (
                Page(html.as_py()),
                (xxh3_64_intdigest(html.as_buffer()) >> 36) + 1,
            )
            weights = _compute_slot_weights(page.blocks)
            slots = {
                block.token: block.element.container.role
                for block in page.blocks
                if not block.furniture
            }
            occurrences = [(element.role, element.place) for element in page.elements]
            occurrences += [
                (block.token, block.place)
                for block in page.blocks
                if block.token in slots
            ]
            counts = Counter(token for token, _ in occurrences)
            n_texts = Counter(slots.values())
            for token, position in occurrences:
                if count := counts.pop(token, 0):
                    totals = sums[host, token, slots.get(token)]
                    for i, value in enumerate(
                        (
                            1,
                            count * page_hash,
                            position,
                            weights.get(token, 0),
                            n_texts[token],
                        )
                    ):
                        totals[i] += times * value
        if sums:
            columns = [*zip(*sums, strict=True), *zip(*sums.values(), strict=True)]
            types = {"host": pa.string()} | dict.fromkeys(
                ["token", "slot", *_SUM_COLUMNS], pa.int64()
            )
            yield pa.record_batch(columns, schema=pa.schema(types))


def _content_digests(htmls: pa.Array) -> pa.Array:
    contents = (
        "\n".join(
            block.text for block in Page(html.as_py()).blocks if not block.furniture
        )
        for html in htmls
    )
    return pa.array(
        [xxh3_64_intdigest(content.encode()) >> 1 for content in contents], pa.int64()
    )


def _compute_duplicate_corrections(pages: DataFrame) -> DataFrame:
    """Return a materialized table of negative weights (`times`) per `version` that cancel out duplicate pages.

    Pages of a host are duplicates if their non-boilerplate text is equal. The lowest version is kept.
    """
    digests = store(
        pages.select(
            "host",
            "version",
            F.arrow_udf(_content_digests, "long")("html").alias("content"),
        )
    )
    canonical = digests.groupBy("host", "content").agg(
        F.min("version").alias("version")
    )
    deltas = canonical.select("version", F.lit(1).alias("times")).union(
        digests.select("version", F.lit(-1))
    )
    corrections = store(
        deltas.groupBy("version").agg(F.sum("times").alias("times")).filter("times < 0")
    )
    drop_materialized(digests)
    return corrections


def _host() -> Column:
    return parse_url_parts(F.col("url"))["host"].alias("host")


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.05
) -> DataFrame:
    """Return a materialized table of each `host` with large, frequent classes, listing their tokens as its `template`.

    A class is frequent if it occurs on at least `min_pages` pages and `min_share` of the host's pages, which caps a
    template at the size of 1 / `min_share` average pages. It is large if it has an element and at least one other
    token. Each token carries its class, page count and mean position. Containers also carry their mean slot weight and
    a `stock` flag, set when nearly all their texts recur on at least `min_pages` pages. Pages of a host with the same
    non-boilerplate text count once.
    """
    keyed = pages.select(_host(), F.make_valid_utf8("html").alias("html")).filter(
        "host <> '' AND html <> ''"
    )
    keyed = keyed.withColumn("version", F.xxhash64("host", "html"))
    # Subtract duplicates from the sums instead of deduplicating the input, to avoid shuffling the other pages.
    corrections = _compute_duplicate_corrections(keyed)
    dupes = (
        bloom_prefilter(keyed, corrections, ["version"])
        .distinct()
        .join(with_join_hint(corrections), "version")
    )
    weighted = keyed.withColumn("times", F.lit(1)).unionByName(dupes).drop("version")
    stats = weighted.mapInArrow(_aggregate_token_stats, _TOKEN_SCHEMA).withColumn(
        "vector", F.col("vector").cast("decimal(28)")
    )
    totals = stats.groupBy("host", "token", "slot").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    tokens = store(totals.filter(F.col("pages") >= min_pages))
    hosts = tokens.filter(F.col("token") == _PAGE_TOKEN).select(
        "host", F.col("pages").alias("host_pages")
    )
    frequent = lookup(tokens, hosts, ["host"]).filter(
        F.col("pages") >= min_share * F.col("host_pages")
    )
    recurring = (
        tokens.groupBy("host", F.col("slot").alias("token"))
        .agg(F.sum("pages").alias("recurring"))
        .dropna()
    )
    is_boilerplate = F.coalesce(
        F.col("recurring") >= _BOILERPLATE_SHARE * F.col("texts"), F.lit(False)
    ).alias("stock")

    means = ((F.col(name) / F.col("pages")).alias(name) for name in ("place", "weight"))
    member = F.struct(
        "token",
        F.xxhash64("pages", "vector").alias("class_id"),
        "pages",
        *means,
        is_boilerplate,
    )
    grouped = frequent.join(recurring, ["host", "token"], "left").groupBy(
        "host", "pages", "vector"
    )
    classes = grouped.agg(
        F.collect_list(member).alias("members"),
        F.bool_or(F.isnull("slot")).alias("has_element"),
    )
    large = classes.filter(
        (F.size("members") > 1) & F.col("has_element")
        | F.array_contains("members.stock", True)
    )
    templates = store(
        large.groupBy("host").agg(
            F.flatten(F.collect_list("members")).alias("template")
        )
    )
    drop_materialized(tokens, corrections)
    return templates


def _match_template(
    page: Page, template: dict[int, dict]
) -> tuple[set[Element], set[int]]:
    """Return the page's elements and text tokens that belong to template classes valid on this page.

    A class is valid if its tokens appear in their usual order. An element matches only if its parent also matches.
    """
    first_positions = {
        element.role: element.place for element in reversed(page.elements)
    }
    first_positions |= {block.token: block.place for block in reversed(page.blocks)}
    tokens = sorted(first_positions.keys() & template.keys(), key=first_positions.get)
    class_orders = defaultdict(list)
    for token in tokens:
        class_orders[template[token]["class_id"]].append(template[token]["place"])
    valid_ids = {
        class_id
        for class_id, positions in class_orders.items()
        if all(a < b for a, b in pairwise(positions))
    }
    valid_ids |= {
        template[token]["class_id"]
        for token in tokens
        if template[token]["pages"] >= _MIN_EVIDENCE_PAGES
    }

    def get_class_id(token: int) -> int | None:
        return template[token]["class_id"] if token in template else None

    matched_elements = {page.elements[0]}
    for element in page.elements:
        if (
            element.parent in matched_elements
            and get_class_id(element.role) in valid_ids
        ):
            matched_elements.add(element)

    def is_template_text(block: Block) -> bool:
        if (
            container := block.element.container
        ) not in matched_elements or container.role not in template:
            return False
        if (
            template[container.role]["stock"]
            and container.tag not in ("article", "main")
            and not container.has_title
        ):
            return True
        if get_class_id(block.token) not in valid_ids:
            return False
        in_element_class = get_class_id(block.token) == get_class_id(block.element.role)
        return in_element_class or template[block.token]["pages"] >= _MIN_EVIDENCE_PAGES

    return matched_elements, {
        block.token for block in page.blocks if is_template_text(block)
    }


def _find_containers(page: Page, role: int, template: dict[int, dict]) -> list[Element]:
    """Return the elements with `role`, or siblings of the same tag and name if the template lets their count vary."""
    containers = [element for element in page.elements if element.role == role]
    first = containers[0]
    if not first.ordinal or not (first.name or first.tag == "section"):
        return containers
    siblings = [
        e
        for e in page.elements
        if (e.parent, e.tag, e.name) == (first.parent, first.tag, first.name)
    ]
    classes = {
        template.get(element.role, {}).get("class_id")
        for element in (first.parent, *siblings)
    }
    next_role = first.role_as(max(element.ordinal for element in siblings) + 1)
    return (
        containers
        if len(classes) == 1 and None not in classes and next_role not in template
        else siblings
    )


def _select_article_blocks(
    page: Page, containers: list[Element], template_tokens: set[int]
) -> list[Block]:
    """Return the content blocks of the containers or their enclosing article, plus a preceding title if there is one.

    Trailing blocks in deeply nested containers, such as comment threads, are dropped.
    """
    first, last = (
        container.article or container for container in (containers[0], containers[-1])
    )
    blocks, roots = page.blocks[first.first : last.end], {first, last, *containers}
    while (
        blocks
        and (tail := blocks[-1].element.container) not in roots
        and tail.parent.container not in roots
    ):
        blocks.pop()
    if blocks and first.parent and not first.has_title:
        preceding = page.blocks[first.parent.first : first.first]
        is_top_level = first.parent.tag in ("", "html", "body")
        titles = [
            b
            for b in preceding
            if b.element.tag == "h1" and not (is_top_level and b.element.in_header)
        ]
        blocks = titles[-1:] + blocks
    return [
        block
        for block in blocks
        if not block.furniture
        and block.token not in template_tokens
        and (
            block.element.tag in HEADING_TAGS
            or block.element.tag == "p"
            or 4 * block.prose >= len(block.text)
        )
    ]


def extract_article(html: str, template: dict[int, dict]) -> str:
    """Extract a page's article using its host's template, keyed by token. If that is empty, use page structure only."""
    page = Page(html)
    matched, template_tokens = _match_template(page, template)
    variable_blocks = [
        block for block in page.blocks if block.token not in template_tokens
    ]
    if all(block.furniture for block in variable_blocks):
        # Duplicate pages make their article look like part of the template.
        variable_blocks, template_tokens = page.blocks, set()
    weights = _compute_slot_weights(variable_blocks)
    static_weights = _compute_slot_weights(
        [block for block in page.blocks if block.token in template_tokens]
    )
    for role in {
        element.role
        for element in matched
        if element.role in weights or element.first == element.end
    }:
        if role in template:
            weights[role] = template[role]["weight"] - static_weights.get(role, 0)
    if max(weights.values(), default=0) <= 0:
        return ""
    containers = _find_containers(page, max(weights, key=weights.get), template)
    return "\n\n".join(
        block.text
        for block in _select_article_blocks(page, containers, template_tokens)
    )


def _extract_articles(
    hosts: pa.Array, htmls: pa.Array, templates: pa.Array
) -> pa.Array:
    templates_by_host, texts = {}, []
    for row, (host, html) in enumerate(zip(hosts.to_pylist(), htmls, strict=True)):
        if host not in templates_by_host:
            templates_by_host[host] = {
                member["token"]: member for member in templates[row].as_py() or ()
            }
        texts.append(extract_article(html.as_py() or "", templates_by_host[host]))
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add or replace `text` with the article extracted from each row's full `html`, using its `url` host's template.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, comments and markup are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by two newlines.
    Null html yields an empty string. Pages without a host or a host template fall back to their own structure.
    All rows are kept, including duplicates.
    """
    keyed = pages.select(_host(), F.struct("*").alias("page"))
    text = F.arrow_udf(_extract_articles, "string")(
        "host", F.make_valid_utf8("page.html"), "template"
    )
    extracted = lookup(keyed, templates, ["host"], "left").select(
        F.col("page").withField("text", text).alias("page")
    )
    return extracted.select("page.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = ensure_parallelism(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    extracted = extract_main_text(pages, infer_templates(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
