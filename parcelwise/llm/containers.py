"""Score the containers of an HTML page to find its main content.

Boilerplate is detected by tag, ARIA role, class or id keywords, or by containing only links. The remaining elements are
scored by the length of their non-link text. A container propagates only part of its score to its parent, so the
innermost container around the content wins.

A notice inside the article may match none of those rules. Each block there with a class or id gets a signature of its
path and text, and a block whose signature appears on most pages of a host is a *template block*.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import filterfalse
from zlib import crc32

from parcelwise.llm.markup import Element, parse_html

CONTAINER_TAGS = frozenset("article body center div form main section td".split())
LIST_TAGS = frozenset("dl ol table ul".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Inside these tags, a class such as `comment` or `header` describes the content and does not indicate boilerplate.
LITERAL_TAGS = frozenset("code pre th thead".split())
TEMPLATE_BLOCK_TAGS = frozenset("div p section".split())

# Boilerplate indicators: an element's tag, its ARIA role, or a keyword in its class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar""".split()
)
# Boilerplate keywords that can also appear in article headings, such as "Side effects" or "Related work".
AMBIGUOUS_WORDS = frozenset(
    "alert consent copyright discussion foot header notice related share side social".split()
)

# Shorter blocks are labels, such as "Ingredients", which count as content no matter how many articles contain them.
MIN_TEMPLATE_BLOCK_CHARS = 24
SCORE_PROPAGATION_FACTOR = 0.5
ARTICLE_BONUS, HEADLINE_BONUS = 3, 2

_RELEVANT_ATTRIBUTES = re.compile("class|id|role|style|itemprop", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile("[0-9]+")
# Classes that describe a page's topic or state rather than an element's position in the template.
_VOLATILE_CLASS = re.compile(
    "(?:author|category|has|is|no|tag|with|without)[-_]|(?:active|even|first|last|odd|.*[-_](?:disabled|enabled|free))$"
)


def spellings(path: str) -> tuple[str, str]:
    """Return the exact path and a variant with its numbers masked.

    Only voting across a host's pages can distinguish a per-page `div.post-7` from a structural `div.column-7`.
    """
    return path, _DIGITS.sub("#", path)


def _words(text: str) -> tuple[str, ...]:
    return tuple(map(str.lower, _WORD.findall(text)))


@dataclass(slots=True, eq=False)
class ScoredElement:
    """An HTML element with its scoring features.

    `step` is its path component: the tag plus its classes, or its id if it has none, as in `div.post-7`. `furniture`
    flags boilerplate, `suspect` flags likely boilerplate, and `declared` flags explicit article markup. `prose` counts
    non-link characters.
    """

    tag: str
    step: str
    furniture: bool
    suspect: bool
    declared: bool
    parent: ScoredElement | None = None
    anchor: tuple[str, ...] = ()
    path_ids: tuple[int, ...] = (0, 0)
    in_link: bool = False
    in_article: bool = False
    in_literal: bool = False
    dropped: bool = False
    headed: bool = False
    own_prose: int = 0
    prose: int = 0
    headline: int = 0
    links: int = 0
    score: float = 0

    @classmethod
    def of(cls, element: Element) -> ScoredElement:
        tag = element.tag
        node = cls(
            tag,
            tag,
            tag in BOILERPLATE_TAGS,
            tag in ("form", "header"),
            tag == "article",
        )
        if element.markup and _RELEVANT_ATTRIBUTES.search(element.markup):
            attrs = element.attributes()
            classes, ids = (
                [*filterfalse(_VOLATILE_CLASS.match, attrs.get(key, "").split())]
                for key in ("class", "id")
            )
            node.step = ".".join(
                [tag, *sorted({name.lower() for name in classes or ids})]
            )
            node.furniture |= (
                attrs.get("role") in BOILERPLATE_ROLES or "hidden" in attrs
            )
            node.furniture |= attrs.get("aria-hidden") == "true" or bool(
                _INVISIBLE.search(attrs.get("style", ""))
            )
            node.suspect |= not BOILERPLATE_WORDS.isdisjoint(_words(" ".join(classes)))
            if not node.suspect and (
                hits := BOILERPLATE_WORDS.intersection(words := _words(" ".join(ids)))
            ):
                node.suspect, node.anchor = True, (
                    words if hits <= AMBIGUOUS_WORDS and len(hits) < len(words) else ()
                )
            node.declared |= (
                attrs.get("itemprop") == "articleBody" or attrs.get("role") == "article"
            )
        return node

    @property
    def paths(self) -> tuple[str, str]:
        """The exact and number-masked paths from the root. Their CRC-32s are the `path_ids`."""
        return spellings("".join(f"/{node.step}" for node in reversed(self.lineage())))

    @property
    def merit(self) -> float:
        return (
            self.score
            * (ARTICLE_BONUS if self.declared else 1)
            * (HEADLINE_BONUS if self.headed else 1)
        )

    def lineage(self) -> list[ScoredElement]:
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


class ScoredPage:
    """A parsed page with its non-boilerplate `containers`. `best` is the top-ranked one that has non-link text."""

    def __init__(self, html: str):
        elements, self._runs = parse_html(html)
        self._boxes = nodes = list(map(ScoredElement.of, elements))
        for node, element in zip(nodes[1:], elements[1:]):
            node.parent = parent = nodes[element.parent]
            node.in_link, node.in_article = (
                parent.in_link or node.tag == "a",
                parent.in_article or parent.declared,
            )
            if parent.in_literal or node.tag in LITERAL_TAGS:
                node.in_literal, node.suspect = True, False
        if any(node.anchor for node in nodes):
            self._spare_anchors(elements)
        for index, text in self._runs:
            if not nodes[index].in_link:
                nodes[index].own_prose += len(text.strip())
        self._measure()
        self._drop_furniture()
        self._score()
        self.containers = [
            node
            for node in nodes
            if not node.dropped and (node.tag in CONTAINER_TAGS or node.declared)
        ]
        self.best = max(
            (node for node in self.containers if node.score),
            key=lambda node: node.merit,
            default=None,
        )

    def choose(self, path_ids: Sequence[int]) -> list[ScoredElement]:
        """Return the containers at the first matching path, falling back to the page's best container."""
        fallback = [self.best] if self.best else []
        for path_id in path_ids:
            if matches := [
                node for node in self.containers if path_id in node.path_ids
            ]:
                match = max(matches, key=lambda node: node.merit)
                # On a page with a different template, the path may be empty or may just wrap the article.
                if (
                    self.best
                    and self.best.declared
                    and (not match.score or match in self.best.lineage())
                ):
                    return fallback
                siblings = [
                    node
                    for node in matches
                    if node.parent is match.parent and node.step == match.step
                ]
                return siblings if "." in match.step else [match]
        return fallback

    def text_of(
        self,
        containers: Sequence[ScoredElement],
        template_signatures: Collection[int] = (),
    ) -> str:
        """Extract whitespace-normalised text in document order, excluding boilerplate and template blocks."""
        blocks = self._holders(containers)
        if template_signatures:
            excluded = {
                node
                for node, (signature, _) in self._signed(blocks, containers).items()
                if signature in template_signatures
            }
            blocks = [block and block not in excluded for block in blocks]
        return " ".join(
            "".join(
                [text for index, text in self._runs if blocks[index] or text == " "]
            ).split()
        )

    def signatures(self, container: ScoredElement) -> list[int]:
        """Return the signatures of the candidate template blocks in a container.

        A block with at least half of the container's text is treated as the article and excluded.
        """
        block_signatures = self._signed(self._holders([container]), [container])
        return sorted(
            {
                signature
                for signature, length in block_signatures.values()
                if 2 * length < container.prose
            }
        )

    def _holders(
        self, containers: Sequence[ScoredElement]
    ) -> list[ScoredElement | None]:
        """Map each retained element in `containers` to its nearest block with a class or id, or else its container."""
        enclosing = {node: node for node in containers}
        for node in self._boxes:
            if node.parent in enclosing:
                enclosing[node] = (
                    node
                    if node.tag in TEMPLATE_BLOCK_TAGS and "." in node.step
                    else enclosing[node.parent]
                )
        return [None if node.dropped else enclosing.get(node) for node in self._boxes]

    def _signed(
        self,
        blocks: Sequence[ScoredElement | None],
        containers: Sequence[ScoredElement],
    ) -> dict[ScoredElement, tuple[int, int]]:
        """Compute the signature and length of each block's own text."""
        block_words = defaultdict(list)
        excluded = {None, *containers}
        for index, text in self._runs:
            if blocks[index] not in excluded:
                block_words[blocks[index]] += text.split()
        texts = {
            node: text
            for node, words in block_words.items()
            if len(text := " ".join(words)) >= MIN_TEMPLATE_BLOCK_CHARS
        }
        return {
            node: (node.path_ids[1] << 31 ^ crc32(text.encode()), len(text))
            for node, text in texts.items()
        }

    def _spare_anchors(self, elements: Sequence[Element]) -> None:
        """Clear `suspect` where an id matches a heading, since it then names a topic rather than a template region."""
        headings = defaultdict(list)
        for index, text in self._runs:
            if elements[block := elements[index].block].tag in HEADING_TAGS:
                headings[block].append(text)
        heading_words = {_words("".join(texts)) for texts in headings.values()}
        for node in self._boxes:
            node.suspect &= not (node.anchor and node.anchor in heading_words)

    def _measure(self) -> None:
        for node in reversed(self._boxes):
            node.prose += node.own_prose
            node.links += node.tag == "a"
            if node.tag == "h1":
                node.headline = node.prose
            if parent := node.parent:
                only_links = (
                    node.links > 1
                    and node.prose <= 2 * node.links
                    and not node.headline
                    and not node.declared
                )
                node.furniture |= only_links and (
                    node.tag in CONTAINER_TAGS or node.tag in LIST_TAGS
                )
                if not node.furniture:
                    parent.prose += node.prose
                    parent.links += node.links
                    parent.headline += node.headline

    def _drop_furniture(self) -> None:
        """Drop boilerplate. Keep suspects that wrap the article, such as a `div.sidebar-layout` or a page-wide form."""
        root = self._boxes[0]
        root.path_ids = tuple(crc32(path.encode()) for path in root.paths)
        for node in self._boxes[1:]:
            node.path_ids = tuple(
                map(
                    crc32,
                    map(str.encode, spellings(f"/{node.step}")),
                    node.parent.path_ids,
                )
            )
            node.furniture |= node.parent.furniture
            has_most_text = 2 * node.prose > root.prose
            wraps_article = (
                node.tag != "header"
                and has_most_text
                and (node.tag == "form" or node.prose > node.headline > 0)
            )
            is_headline = node.tag == "h1" and node.in_article
            node.dropped = (
                node.furniture
                or (node.parent.dropped or node.suspect and not wraps_article)
                and not is_headline
            )

    def _score(self) -> None:
        """Propagate scores bottom-up. Elements inside an article and repeated sibling sections propagate in full."""
        retained = [node for node in self._boxes if not node.dropped]
        sibling_counts = Counter(
            (node.parent, node.step)
            for node in retained
            if node.tag == "section" or "." in node.step
        )
        for node in reversed(retained):
            node.score += node.own_prose
            if parent := node.parent:
                is_part = (
                    node.tag not in CONTAINER_TAGS
                    or node.in_article
                    or sibling_counts[parent, node.step] > 1
                )
                parent.score += node.score * (
                    1 if is_part else SCORE_PROPAGATION_FACTOR
                )
                parent.headed |= node.tag == "h1" and parent.parent is not None
