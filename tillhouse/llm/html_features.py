"""Block features for the extractor, derived from ancestor tags and attributes, page position and text."""

import re
from bisect import bisect
from collections.abc import Iterable
from itertools import pairwise, repeat

from tillhouse.llm.html_blocks import BLOCK_TAGS, Page, parse_attributes, is_hidden

# Keywords commonly found in the class, id or role of each page section.
PART_NAMES = {
    "content": "article blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar",
    "header": "banner brand header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsense advert advertisement adverts promo promotion sponsor sponsored",
    "form": "login newsletter search share sharing signup social subscribe",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
}
_PART_BY_WORD = {
    word: part for part, words in PART_NAMES.items() for word in words.split()
}
_BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "header", "menu", "nav")
_WRAPPER_TAGS = ("blockquote", "dl", "figure", "li", "ol", "ul")

_WORD_COUNT_THRESHOLDS = (3, 6, 13, 30)
_LINK_DENSITY_THRESHOLDS = (0.05, 0.4, 0.8)

# Score multiplier for the headline's container when selecting the core element.
_HEADLINE_BONUS = 3

FEATURES = (
    *(f"in {tag}" for tag in sorted(BLOCK_TAGS)),
    *(f"named {part}" for part in PART_NAMES),
    *(f"words {bucket}" for bucket in range(len(_WORD_COUNT_THRESHOLDS) + 1)),
    *(f"links {bucket}" for bucket in range(len(_LINK_DENSITY_THRESHOLDS) + 1)),
    "hidden",
    "under side heading",
    "bare legal line",
    "side matter",
    "in landmark",
    "outside landmark",
    "in core",
    "longest of core",
    "heading of core",
    "child of core",
    "in story",
    "headline",
    "before headline",
    "ends a sentence",
    "legal wording",
)
BIT = {name: 1 << index for index, name in enumerate(FEATURES)}

_BOILERPLATE_NAME_BITS = sum(
    BIT[f"named {part}"] for part in PART_NAMES if part != "content"
)
_BOILERPLATE_BITS = (
    sum(BIT[f"in {tag}"] for tag in _BOILERPLATE_TAGS)
    | _BOILERPLATE_NAME_BITS
    | BIT["hidden"]
    | BIT["under side heading"]
    | BIT["bare legal line"]
)
_SUBHEADING_BITS = sum(BIT[f"in h{level}"] for level in range(2, 7))
_CONTENT_BITS = BIT["in article"] | BIT["in main"] | BIT["named content"]
_HEADER_BITS = BIT["in header"] | BIT["named header"]

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A section keyword with an optional prefix or suffix, as in `sitefooter` or `commentlist`.
_PART_WORD = re.compile(
    rf"(?:main|page|site|sub|top)?({'|'.join(_PART_BY_WORD)})(?:area|bar|block|box|links|list|menu|slot|unit|wrap|wrapper)?"
)
# Class names that describe the page or its topic rather than the element itself.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|topic|with)[-_]\S*")
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ )?(?:readers?'? )?comments?(?: \(\d+\))?:?|\d+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|(?:more|popular|recent|related) (?:articles|posts|stories)",
    re.IGNORECASE,
)
_LEGAL_WORDING = ("©", "ookies", "ights reserved", "rivacy policy")


def extract_block_features(page: Page) -> list[int]:
    """Return a bitmask of `FEATURES` for each block."""
    if not page.blocks:
        return []
    inherited = _inherit_features(page)
    bits = [
        inherited[element] | _text_features(text, link_density)
        for text, element, link_density in page.blocks
    ]
    _mark_by_wording(page, bits)
    prose_lengths = [
        0.0 if mask & _BOILERPLATE_BITS else len(text) * (1 - link_density)
        for mask, (text, _, link_density) in zip(bits, page.blocks)
    ]
    headline = _find_headline(bits, prose_lengths)
    heading = None if headline is None else page.blocks[headline][1]
    landmark = _find_landmark(page, prose_lengths, heading)
    if heading and (
        bits[headline] & BIT["in h1"] or landmark in (0, *_ancestor_path(page, heading))
    ):
        bits[headline] = bits[headline] & ~_HEADER_BITS | BIT["headline"]
        bits[:headline] = [mask | BIT["before headline"] for mask in bits[:headline]]
    else:
        heading = None

    regions = _region_features(page, prose_lengths, heading, landmark)
    for index, (_, element, _) in enumerate(page.blocks):
        if bits[index] & _BOILERPLATE_BITS:
            bits[index] |= BIT["side matter"]
        elif landmark and not regions[element] & BIT["in landmark"]:
            bits[index] |= BIT["outside landmark"]
        else:
            bits[index] |= regions[element]
    if core_blocks := [
        index
        for index, mask in enumerate(bits)
        if mask & BIT["child of core"] and prose_lengths[index]
    ]:
        bits[max(core_blocks, key=prose_lengths.__getitem__)] |= BIT["longest of core"]
        bits[core_blocks[0]] |= (
            BIT["heading of core"] if bits[core_blocks[0]] & _SUBHEADING_BITS else 0
        )
    return bits


def _text_features(text: str, link_density: float) -> int:
    bits = (
        BIT[f"words {bisect(_WORD_COUNT_THRESHOLDS, text.count(' ') + 1)}"]
        | BIT[f"links {bisect(_LINK_DENSITY_THRESHOLDS, link_density)}"]
    )
    bits |= BIT["ends a sentence"] if text[-1] in ".!?" else 0
    return (
        bits | BIT["legal wording"]
        if any(phrase in text for phrase in _LEGAL_WORDING)
        else bits
    )


def _element_features(tag: str, raw_attributes: str) -> int:
    bits = BIT.get(f"in {tag}", 0)
    attributes = parse_attributes(raw_attributes)
    if is_hidden(attributes) or attributes.get("aria-hidden") == "true":
        bits |= BIT["hidden"]
    if bits & (BIT["in h1"] | _SUBHEADING_BITS):
        # Ignore a heading's id, which is usually a slug of its text.
        attributes.pop("id", None)
    names = [
        tag if "-" in tag else "",
        *(attributes.get(name, "") for name in ("class", "id", "role", "aria-label")),
    ]
    for word in _NAME_WORD.findall(_MODIFIER.sub("", " ".join(names))):
        if match := _PART_WORD.fullmatch(word.lower()):
            bits |= BIT[f"named {_PART_BY_WORD[match[1]]}"]
    return bits & ~BIT["named header"] if bits & _SUBHEADING_BITS else bits


def _subtree_totals(page: Page, block_values: Iterable[float]) -> list[float]:
    """Sum the per-block values over each element's subtree."""
    totals = [0.0] * len(page.elements)
    for (_, element, _), value in zip(page.blocks, block_values):
        totals[element] += value
    for element in range(len(totals) - 1, 0, -1):
        totals[page.elements[element][2]] += totals[element]
    return totals


def _ancestor_path(page: Page, element: int | None) -> list[int]:
    """Return an element and its ancestors, innermost first, excluding the root."""
    path = []
    while element:
        path.append(element)
        element = page.elements[element][2]
    return path


def _inherit_features(page: Page) -> list[int]:
    """Return each element's feature bitmask combined with those of its ancestors.

    A wrapper around the main content, such as a form or a `div` of class `sidebar-layout`, is not boilerplate.
    Such a wrapper contains an `h1` or `main` element, plus either most of the text or the largest landmark.
    """
    text_lengths = _subtree_totals(page, (len(text) for text, _, _ in page.blocks))
    has_h1_or_main = [tag in ("h1", "main") for tag, _, _ in page.elements]
    for element in range(len(has_h1_or_main) - 1, 0, -1):
        has_h1_or_main[page.elements[element][2]] |= has_h1_or_main[element]
    landmarks = (
        i
        for i, (tag, _, _) in enumerate(page.elements)
        if has_h1_or_main[i] and tag in ("article", "main")
    )
    landmark_ancestors = set(
        _ancestor_path(page, max(landmarks, key=text_lengths.__getitem__, default=None))
    )

    inherited = [0] * len(text_lengths)
    for element, (tag, attributes, parent) in enumerate(page.elements):
        mask = (
            _element_features(tag, attributes)
            if attributes or "-" in tag
            else BIT[f"in {tag}"]
        )
        if (
            tag == "body"
            or has_h1_or_main[element]
            and tag != "header"
            and 2 * text_lengths[element] > text_lengths[0]
        ):
            mask &= ~_BOILERPLATE_BITS
        elif element in landmark_ancestors:
            mask &= ~(_BOILERPLATE_NAME_BITS | BIT["hidden"] | BIT["in form"])
        inherited[element] = inherited[parent] | mask
    return inherited


def _mark_by_wording(page: Page, bits: list[int]) -> None:
    """Flag boilerplate blocks in `bits` based on their text.

    Covers blocks from a heading such as "3 comments" to the end of its parent, and a trailing
    legal notice outside any container.
    """
    last_descendant = list(range(len(page.elements)))
    for element in range(len(last_descendant) - 1, 0, -1):
        parent = page.elements[element][2]
        last_descendant[parent] = max(last_descendant[parent], last_descendant[element])

    section = range(0)
    for index, (text, element, _) in enumerate(page.blocks):
        parent = page.elements[element][2]
        if (
            element not in section
            and bits[index] & _SUBHEADING_BITS
            and _BOILERPLATE_HEADING.fullmatch(text)
        ):
            section = range(parent, last_descendant[parent] + 1)
        elif bits[index] & BIT["in h1"]:
            section = range(0)
        if element in section:
            bits[index] |= BIT["under side heading"]
    if (
        bits[-1] & BIT["legal wording"]
        and not bits[-1] & _CONTENT_BITS
        and page.elements[parent][0] == "body"
    ):
        bits[-1] |= BIT["bare legal line"]


def _find_headline(bits: list[int], prose_lengths: list[float]) -> int | None:
    """Find the first `h1` block that is not the site title, falling back to a subheading that starts the content.

    Either may be in an article's header. An `h1` with no prose before the next `h1` is treated as the site title.
    """
    exempt_masks = (_HEADER_BITS if mask & _CONTENT_BITS else 0 for mask in bits)
    candidates = [
        index
        for index, exempt in enumerate(exempt_masks)
        if not bits[index] & _BOILERPLATE_BITS & ~exempt
    ]
    if headings := [index for index in candidates if bits[index] & BIT["in h1"]]:
        return next(
            (
                start
                for start, end in pairwise(headings)
                if any(prose_lengths[start + 1 : end])
            ),
            headings[-1],
        )
    first_content = [index for index in candidates if bits[index] & _CONTENT_BITS][:1]
    return next(
        (index for index in first_content if bits[index] & _SUBHEADING_BITS), None
    )


def _find_landmark(page: Page, prose_lengths: list[float], heading: int | None) -> int:
    """Find the `article` enclosing the `h1` headline, falling back to one with much of the prose, `main` or the root."""
    totals = _subtree_totals(page, prose_lengths)
    ancestor_by_tag = {
        page.elements[i][0]: i for i in reversed(_ancestor_path(page, heading))
    }
    if "h1" in ancestor_by_tag and "article" in ancestor_by_tag:
        return ancestor_by_tag["article"]

    def find_largest(target_tag: str) -> int:
        elements = (
            i
            for i, (tag, _, _) in enumerate(page.elements)
            if tag == target_tag and totals[i]
        )
        return max(elements, key=totals.__getitem__, default=0)

    article = find_largest("article")
    main = find_largest("main")
    return article if article and 3 * totals[article] > totals[main] else main


def _region_features(
    page: Page, prose_lengths: list[float], heading: int | None, landmark: int
) -> list[int]:
    """Return a bitmask for each element indicating whether it is in the landmark, core and story regions.

    The core is the element within the landmark whose children contain the most prose. The story is
    the lowest common ancestor of the core and the headline.
    """
    parents = [parent for _, _, parent in page.elements]
    block_counts = _subtree_totals(page, repeat(1))
    containers = [0] * len(parents)
    in_landmark = [False] * len(parents)
    for element, parent in enumerate(parents):
        parent_is_wrapper = (
            page.elements[parent][0] in _WRAPPER_TAGS or block_counts[parent] == 1
        )
        containers[element] = containers[parent] if parent_is_wrapper else parent
        in_landmark[element] = element == landmark or in_landmark[parent]
    scores = [0.0] * len(parents)
    for (_, element, _), length in zip(page.blocks, prose_lengths):
        scores[containers[element]] += length * in_landmark[element]

    if heading:
        scores[containers[heading]] *= _HEADLINE_BONUS
    core = story = scores.index(max(scores))
    other = core if heading is None else heading
    while story != other:
        story, other = min(story, other), parents[max(story, other)]
    regions = [0] * len(parents)
    for element, name in ((core, "in core"), (story, "in story")):
        # A region that spans the whole body does not distinguish any blocks.
        regions[element] |= BIT[name] if page.elements[element][0] != "body" else 0
    if landmark:
        regions[landmark] |= BIT["in landmark"]
    if (
        landmark
        and heading
        and any(
            page.elements[ancestor][0] == "main"
            for ancestor in _ancestor_path(page, story)
        )
    ):
        # The headline may precede its article, as long as both are inside the `main` element.
        regions[heading] |= BIT["in landmark"]
    for element, parent in enumerate(parents):
        regions[element] |= regions[parent]
    return [
        mask | BIT["child of core"] if container == core else mask
        for mask, container in zip(regions, containers)
    ]
