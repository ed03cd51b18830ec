"""Parse a page's HTML into a tree of layout branches and the text blocks they contain.

A branch is a layout element, such as a ``div``, a list or a table cell. Paragraphs, headings and list items belong to
the nearest branch regardless of their classes, so they are never classified separately from their article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

import xxhash

# Zone labels derived from the page's own markup: boilerplate (menus, adverts, etc.), suspected boilerplate (a partial
# class or id match), outside the declared article, unmarked, and inside the declared article.
FURNITURE = "furniture"
SUSPECT = "suspect"
BESIDE_ARTICLE = "beside_article"
UNMARKED = "unmarked"
ARTICLE = "article"
# A branch's text is split into this many chunks of words, so repeated text still matches when part of it varies.
PIECES = 4

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = _HEADINGS | frozenset(
    "address blockquote caption dd dt figcaption hgroup legend li p pre summary tbody tfoot th thead".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Containers that are part of the surrounding text, but can also be used for page layout.
_TEXT_CONTAINERS = frozenset("article details dl figure ol table td tr ul".split())
_CONTAINERS = (
    _BOILERPLATE_TAGS
    | _TEXT_CONTAINERS
    | frozenset("center div fieldset main section".split())
)
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Keywords that sites use in the classes and ids of boilerplate elements.
_ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_COMMENT_NAMES = frozenset("comment commentlist comments disqus replies".split())
_MASTHEAD_NAMES = frozenset("banner header masthead".split())
_BOILERPLATE_NAMES = (_ADVERT_NAMES | _COMMENT_NAMES | _MASTHEAD_NAMES).union(
    "breadcrumb breadcrumbs consent cookie cookies copyright foot footer gdpr menu modal nav navbar navigation "
    "newsletter notice pager pagination popup recommended related reply share sharing sidebar signup social subscribe "
    "toolbar topbar widget".split()
)
# Keywords for the article itself, whose header holds the article title rather than the site title.
_STORY_NAMES = frozenset("article entry post story".split())
_HIDING_STYLE = re.compile(
    r"display\s*:\s*none|(?<![\w-])visibility\s*:\s*hidden", re.IGNORECASE
)
# State and topic classes, such as "has-sidebar" or "tag-cookies", do not indicate the element's role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:has|is|no|with|without|category|tag)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
# Sentinel rank for non-heading blocks. Headings h1-h6 have ranks 1-6.
_NO_HEADING = 7


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _split_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}


@dataclass
class _Branch:
    parent: int
    tag: str
    signature: str
    mark: str | None = None
    may_wrap_page: bool = False
    is_main: bool = False
    is_article: bool = False
    first_block: int = 0
    style: list[str] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    own_chars: int = 0
    link_chars: int = 0
    top_heading: int = _NO_HEADING
    has_prose: bool = False


@dataclass
class _Element:
    """An open element on the parser stack, with the state that applies to the text inside it."""

    tag: str
    branch: int = 0
    nearest_block: int = 0
    is_block: bool = True
    is_muted: bool = False
    is_link: bool = False


class _OutlineParser(HTMLParser):
    """Collects branches and blocks, closing elements as browsers do. Non-recursive, so nesting depth is unlimited."""

    def __init__(self) -> None:
        super().__init__()
        self.branches = [_Branch(-1, "body", "body")]
        self.texts: list[str] = []
        self.owners: list[int] = []
        self.linked_blocks: set[int] = set()
        self._stack = [_Element("body")]
        self._depths: defaultdict[str, list[int]] = defaultdict(lambda: [0])
        self._pending: list[str] = []
        self._link_chars = 0

    def _depth_of(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the depth of the innermost open element among ``tags``, or 0 if there is none."""
        return max(self._depths[tag][-1] for tag in tags)

    def end_block(self) -> None:
        if self._pending:
            text = " ".join("".join(self._pending).split())
            owner = self._stack[-1].branch
            tag = self._stack[self._stack[-1].nearest_block].tag
            branch = self.branches[owner]
            branch.blocks.append(len(self.texts))
            branch.own_chars += len(text)
            branch.link_chars += min(self._link_chars, len(text))
            if tag in _HEADINGS:
                branch.top_heading = min(branch.top_heading, int(tag[1]))
            else:
                branch.has_prose = True
            if self._link_chars >= len(text):
                self.linked_blocks.add(len(self.texts))
            self.texts.append(text)
            self.owners.append(owner)
            self._pending, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._stack):
            if self._stack[-1].is_block and not self._stack[-1].is_muted:
                self.end_block()
            self._depths[self._stack.pop().tag].pop()

    def _close_implied(self, tag: str) -> None:
        if (paragraph_depth := self._depths["p"][-1]) and self._stack[
            paragraph_depth
        ].is_muted == self._stack[-1].is_muted:
            self._close_from(paragraph_depth)
        if tag in _HEADINGS and self._stack[-1].tag in _HEADINGS:
            self._close_from(len(self._stack) - 1)
        if tag in _IMPLIED_ENDS:
            close_depth, scope_depth = map(self._depth_of, _IMPLIED_ENDS[tag])
            self._close_from(close_depth if close_depth > scope_depth else 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCKS or tag == "hr":
            self._close_implied(tag)
            if not self._stack[-1].is_muted:
                self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            element = self._open(tag, {name: value or "" for name, value in attrs})
            self._depths[tag].append(len(self._stack))
            self._stack.append(element)

    def _mark(
        self, tag: str, attributes: dict[str, str], classes: list[str]
    ) -> tuple[str | None, bool]:
        """Return the element's boilerplate label, if any, and whether a ``FURNITURE`` element may wrap the whole page.

        A class or id made up only of boilerplate keywords is trusted. In a longer name, a keyword may be a topic or a
        state, as in ``related-work`` or ``comments-open``. Heading and section ids are often derived from their text.
        """
        in_article = self._depth_of(("article",))
        id_words = set() if tag in _HEADINGS else _split_name(attributes.get("id", ""))
        word_sets = (
            []
            if self._depth_of(("pre", "code"))
            else [id_words, *map(_split_name, classes)]
        )
        words, boilerplate_keywords = set().union(*word_sets), _BOILERPLATE_NAMES
        if tag == "header" or "header" in words:
            context_words = words | _split_name(
                self.branches[self._stack[-1].branch].signature
            )
            if (
                in_article or self._depth_of(("main",)) or context_words & _STORY_NAMES
            ) and "site" not in words:
                boilerplate_keywords -= {"header"}
            elif tag == "header":
                return FURNITURE, False
        has_boilerplate_role = (
            attributes.get("role", "").lower() in _BOILERPLATE_ROLES
            or attributes.get("itemprop") == "comment"
        )
        if has_boilerplate_role or any(
            word_set and word_set <= boilerplate_keywords for word_set in word_sets
        ):
            return FURNITURE, False
        if tag in _BOILERPLATE_TAGS - {"header"}:
            return FURNITURE, tag == "form"
        strong_keywords = (
            _COMMENT_NAMES if tag == "section" else _COMMENT_NAMES | _ADVERT_NAMES
        )
        if tag == "section" or in_article:
            words = set().union(words & strong_keywords, *word_sets[1:])
        if tag in ("article", "main") or not words & boilerplate_keywords:
            return None, False
        if words & strong_keywords or not in_article:
            return FURNITURE, tag == "div" and not words & _MASTHEAD_NAMES
        return None if tag == "section" else SUSPECT, False

    def _open(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._stack[-1]
        role = attributes.get("role", "").lower()
        classes = _DESCRIPTIVE_CLASS.sub("", attributes.get("class", "")).split()
        names = attributes.get("id", "").split() + classes
        has_markup_hints = (
            names or role or "itemprop" in attributes or tag in _BOILERPLATE_TAGS
        )
        mark, may_wrap_page = (
            self._mark(tag, attributes, classes) if has_markup_hints else (None, False)
        )
        in_running_text = (
            bool(self._pending) or self._stack[parent.nearest_block].tag in _TEXT_BLOCKS
        )
        is_block = tag in _BLOCKS or bool(mark) and not in_running_text
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style", ""))
        )
        is_inline_advert = bool(
            mark and not is_block and _split_name(" ".join(names)) & _ADVERT_NAMES
        )
        is_muted = (
            parent.is_muted or tag in _UNRENDERED_TAGS or is_hidden or is_inline_advert
        )
        is_link = parent.is_link or tag == "a" and "href" in attributes
        nearest_block = len(self._stack) if is_block else parent.nearest_block
        element = _Element(
            tag, parent.branch, nearest_block, is_block, is_muted, is_link
        )
        if is_block and not is_muted:
            signature = " ".join(
                [tag, *sorted(_DIGITS.sub("0", name) for name in names)]
            )
            self.branches[parent.branch].style.append(signature)
            if tag in _CONTAINERS or mark:
                is_main = tag == "main" or role == "main"
                is_article = (
                    "article" in (tag, role)
                    or attributes.get("itemprop") == "articleBody"
                )
                element.branch = len(self.branches)
                self.branches.append(
                    _Branch(
                        parent.branch,
                        tag,
                        signature,
                        mark,
                        may_wrap_page,
                        is_main,
                        is_article,
                        len(self.texts),
                    )
                )
        return element

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth_of(_HEADINGS) if tag in _HEADINGS else self._depths[tag][-1]
        if tag == "p" and not depth and not self._stack[-1].is_muted:
            self.end_block()
        # An inline formatting end tag, as in <b><p>one</b> two, does not close the blocks opened inside it.
        element = self._stack[depth]
        if (
            element.is_block
            or element.is_muted
            or element.is_link
            or self._stack[-1].nearest_block < depth
        ):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_muted and (self._pending or data.strip()):
            self._pending.append(data)
            self._link_chars += len(data) * element.is_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; some versions of the base class raise an error on it."""
        return self.parse_bogus_comment(i, report)


def _propagate_flags_down(branches: list[_Branch], flags: list[bool]) -> list[bool]:
    """Return whether each branch or any of its ancestors is flagged. Parents must precede their children."""
    flags = list(flags)
    for index, branch in enumerate(branches[1:], 1):
        flags[index] |= flags[branch.parent]
    return flags


def _propagate_flags_up(branches: list[_Branch], flags: list[bool]) -> list[bool]:
    """Return whether each branch or any of its descendants is flagged."""
    flags = list(flags)
    for index in range(len(branches) - 1, 0, -1):
        flags[branches[index].parent] |= flags[index]
    return flags


def _sum_subtrees(
    branches: list[_Branch], counts: list[int], excluded: list[bool]
) -> list[int]:
    """Sum ``counts`` over each branch's subtree. An ``excluded`` branch contributes nothing to its ancestors."""
    totals = list(counts)
    for index in range(len(branches) - 1, 0, -1):
        totals[branches[index].parent] += 0 if excluded[index] else totals[index]
    return totals


def _find_page_wrapper(branches: list[_Branch], marked: list[bool]) -> int | None:
    """Find the form or misleadingly named container that wraps the main content, if there is none outside it.

    Returns the index of the first candidate with the highest-ranking heading, or ``None``.
    """

    def sum_excluding_boilerplate(counts: list[int]) -> list[int]:
        return _sum_subtrees(branches, counts, marked)

    in_definite_boilerplate = _propagate_flags_down(
        branches, [flag and not b.may_wrap_page for b, flag in zip(branches, marked)]
    )
    if not (
        containers := [
            i
            for i, branch in enumerate(branches)
            if branch.may_wrap_page and not in_definite_boilerplate[i]
        ]
    ):
        return None
    char_counts = sum_excluding_boilerplate([branch.own_chars for branch in branches])
    prose_counts = sum_excluding_boilerplate([branch.has_prose for branch in branches])
    heading_counts = [
        sum_excluding_boilerplate([b.top_heading <= rank for b in branches])
        for rank in range(1, _NO_HEADING)
    ]
    ranks = [_NO_HEADING - sum(map(bool, counts)) for counts in zip(*heading_counts)]
    region_counts = _sum_subtrees(
        branches,
        [flag or b.is_article for b, flag in zip(branches, marked)],
        [False] * len(branches),
    )
    candidates = [
        (ranks[i], i)
        for i in containers
        if (ranks[i] < _NO_HEADING or region_counts[i] > 1)
        and (char_counts[i] > char_counts[0] or ranks[i] == 1)
        if ranks[i] < ranks[0] or ranks[0] == _NO_HEADING or not prose_counts[0]
    ]
    return min(candidates)[1] if candidates else None


def _flag_secondary_articles(
    branches: list[_Branch], is_boilerplate: list[bool], linked_blocks: set[int]
) -> list[bool]:
    """Flag ``article`` elements that are reader comments or teasers but have no class or id to indicate it.

    An article is flagged if it lacks the page title and either another article has both the title and prose, or it
    starts with a link and the main content is not marked up as an article.
    """
    ranks = [
        _NO_HEADING if skipped else branch.top_heading
        for branch, skipped in zip(branches, is_boilerplate)
    ]
    title_rank = min(*ranks, 2)
    has_title = _propagate_flags_up(branches, [rank == title_rank for rank in ranks])
    untitled = [
        branch.tag == "article" and not has_title[i]
        for i, branch in enumerate(branches)
    ]
    if not any(untitled):
        return untitled
    prose_counts = _sum_subtrees(
        branches,
        [
            branch.has_prose and not is_boilerplate[i]
            for i, branch in enumerate(branches)
        ],
        untitled,
    )
    content_branches = [
        branch for i, branch in enumerate(branches) if has_title[i] and prose_counts[i]
    ]
    if any(content_branch.is_article for content_branch in content_branches):
        return untitled
    return [
        bool(content_branches) and untitled[i] and branch.first_block in linked_blocks
        for i, branch in enumerate(branches)
    ]


def _flag_boilerplate(branches: list[_Branch], linked_blocks: set[int]) -> list[bool]:
    """Flag boilerplate branches. Wrappers of the main content or sole article are exempt, regardless of class or id."""
    marked = [branch.mark == FURNITURE for branch in branches]
    has_title = _propagate_flags_up(
        branches, [branch.top_heading == 1 for branch in branches]
    )
    titled = [
        branch.is_article and has_title[i] and not marked[i]
        for i, branch in enumerate(branches)
    ]
    has_single_article = sum(titled) == 1
    is_main_content = [
        branch.is_main or has_single_article and titled[i]
        for i, branch in enumerate(branches)
    ]
    if not any(is_main_content) and (wrapper := _find_page_wrapper(branches, marked)):
        is_main_content[wrapper] = True
    marked = [
        is_marked and not wraps_content
        for is_marked, wraps_content in zip(
            marked, _propagate_flags_up(branches, is_main_content)
        )
    ]
    secondary = _flag_secondary_articles(
        branches, _propagate_flags_down(branches, marked), linked_blocks
    )
    return _propagate_flags_down(
        branches,
        [
            is_marked or is_secondary
            for is_marked, is_secondary in zip(marked, secondary)
        ],
    )


def _classify_zones(branches: list[_Branch], linked_blocks: set[int]) -> list[str]:
    """Assign each branch a zone based on the markup.

    Multiple articles that together hold less than half of the non-boilerplate text are treated as teasers, and their
    article markup is ignored.
    """
    is_boilerplate = _flag_boilerplate(branches, linked_blocks)
    is_suspect = _propagate_flags_down(
        branches, [branch.mark == SUSPECT for branch in branches]
    )
    articles = [
        branch.is_article and not skipped
        for branch, skipped in zip(branches, is_boilerplate)
    ]
    in_article = _propagate_flags_down(branches, articles)
    in_main = _propagate_flags_down(branches, [branch.is_main for branch in branches])
    char_counts = [
        0 if skipped else branch.own_chars
        for branch, skipped in zip(branches, is_boilerplate)
    ]
    article_chars = sum(
        count for count, inside in zip(char_counts, in_article) if inside
    )
    if sum(articles) == 1 or any(articles) and 2 * article_chars >= sum(char_counts):
        fallback = [
            UNMARKED if branch.is_main else BESIDE_ARTICLE for branch in branches
        ]
        zones = [
            ARTICLE if inside else zone for inside, zone in zip(in_article, fallback)
        ]
    else:
        fallback = BESIDE_ARTICLE if any(in_main) else UNMARKED
        zones = [UNMARKED if inside else fallback for inside in in_main]
    return [
        FURNITURE if is_boilerplate[i] else SUSPECT if is_suspect[i] else zone
        for i, zone in enumerate(zones)
    ]


def _hash_paths(branches: list[_Branch]) -> list[tuple[int, int, int]]:
    """Return three hashes of each branch's signature path from the root, used as keys for merging pages.

    Siblings with the same signature are indexed from the start in the first hash, from the end in the second, and not
    at all in the third. Template elements before or after a variable number of siblings therefore align on one of them.
    """
    siblings = defaultdict(list)
    for index, branch in enumerate(branches):
        siblings[branch.parent, branch.signature].append(index)
    positions = {
        index: (offset, len(group) - offset, None)
        for group in siblings.values()
        for offset, index in enumerate(group)
    }
    paths = [(0, 1, 2)]
    for index, branch in enumerate(branches[1:], 1):
        steps = zip(positions[index], paths[branch.parent])
        paths.append(
            tuple(
                _hash(f"{branch.signature} {position}", parent_hash)
                for position, parent_hash in steps
            )
        )
    return paths


def _pieces(text: str, path_seed: int) -> list[int]:
    words = text.split()
    boundaries = [len(words) * i // PIECES for i in range(PIECES + 1)]
    return [
        _hash(" ".join(words[start:end]), path_seed + start)
        for start, end in pairwise(boundaries)
        if start < end
    ]


def outline(html: str | None) -> dict[str, list]:
    """Parse a page into its ``branches`` (root first), non-empty block ``texts`` (in page order) and their ``owners``.

    A branch's ``style`` is a hash of its sequence of child elements, and its ``pieces`` are hashes of chunks of its own
    text, seeded by their position in the page. ``is_attached`` is true if it only structures the surrounding text: a
    list, a table, or a container with no text of its own other than headings.
    """
    parser = _OutlineParser()
    parser.feed((html or "").removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    annotated_branches = zip(
        parser.branches,
        _hash_paths(parser.branches),
        _classify_zones(parser.branches, parser.linked_blocks),
    )
    branches = [
        {
            "path": path,
            "path_from_end": path_from_end,
            "parent": branch.parent,
            "zone": zone,
            "is_attached": branch.tag in _TEXT_CONTAINERS or not branch.has_prose,
            "style": _hash("|".join(branch.style)),
            "chars": branch.own_chars,
            "link_chars": branch.link_chars,
            "blocks": branch.blocks,
            "pieces": _pieces(
                " ".join(parser.texts[block] for block in branch.blocks), path_seed
            ),
        }
        for branch, (path, path_from_end, path_seed), zone in annotated_branches
    ]
    return {"branches": branches, "texts": parser.texts, "owners": parser.owners}
