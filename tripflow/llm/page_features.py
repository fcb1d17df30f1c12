"""Per-node features for the main text extractor: markup, text statistics and position in the page."""

import re
from collections.abc import Sequence
from itertools import chain
from math import prod

import numpy as np

from tripflow.llm.batches import lengths_to_offsets
from tripflow.llm.html_tree import TEXT_NODE, Page, parse_attributes
from tripflow.llm.tree_crf import Observations, Forest

# Groups of tags that the model treats as equivalent. Unlisted tags default to "box", a generic container.
_TAG_GROUPS = {
    "text": TEXT_NODE,
    "paragraph": "p pre blockquote figure figcaption caption",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "box": "div section",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav menu aside footer address dialog",
    "form": "form fieldset search",
    "control": "button input label legend",
    "page": "body",
}
# Page roles and the keywords that identify them in a tag, class, id or role. Later entries take precedence.
_ROLE_KEYWORDS = {
    "none": "",
    "content": "article content entry main post prose story",
    "header": "banner header masthead topbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination share sharing social tags",
    "footer": "colophon contentinfo copyright foot footer legal",
    "form": "button form label login newsletter search signup subscribe",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo promoted sponsor sponsored",
    "comments": "comment comments discussion feedback replies reply respond responses",
}
_BOILERPLATE_PHRASES = re.compile(
    r"©|rights reserved|cookies|advertisement|sponsored|subscribe|sign in|comments|reply"
)
_BOILERPLATE_MAX_CHARS = 240
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_GROUP_IDS = {name: group_id for group_id, name in enumerate(_TAG_GROUPS)}
_TAG_TO_GROUP_ID = {
    tag: _GROUP_IDS[name] for name, tags in _TAG_GROUPS.items() for tag in tags.split()
}
ROLE_IDS = {name: role_id for role_id, name in enumerate(_ROLE_KEYWORDS)}
_KEYWORD_TO_ROLE_ID = {
    word: ROLE_IDS[name]
    for name, words in _ROLE_KEYWORDS.items()
    for word in words.split()
}

# (category code per node, cardinality)
CategoricalFeature = tuple[np.ndarray, int]


def infer_role(tag: str, attributes: str) -> int:
    """Infer an element's role id from keywords in its tag and attributes."""
    attrs = parse_attributes(attributes)
    names = " ".join(
        [tag, *(attrs.get(name, "") for name in ("class", "id", "role", "itemprop"))]
    )
    return max(
        (
            _KEYWORD_TO_ROLE_ID.get(word.lower(), 0)
            for word in _NAME_WORD.findall(names)
        ),
        default=0,
    )


def extract_features(pages: Sequence[Page]) -> Observations:
    """Compute features and edge types for the concatenated nodes of one or more pages."""
    nodes = _NodeArrays(pages)
    templates = _build_feature_templates(nodes)
    offsets = lengths_to_offsets(
        [prod(cardinality for _, cardinality in template) for template in templates]
    )
    features = (
        np.column_stack(
            [np.ravel_multi_index(*zip(*template)) for template in templates]
        )
        + offsets[:-1]
    )
    node_type, num_node_types = nodes.kind
    has_all_parent_text = nodes.chars == nodes.chars[nodes.above]
    edge_types = np.where(
        nodes.chars == 0, 2 * num_node_types, 2 * node_type + has_all_parent_text
    )
    return Observations(
        nodes.forest, features, int(offsets[-1]), edge_types, 2 * num_node_types + 1
    )


class _NodeArrays:
    """Arrays with one value per node. Counts prefixed with ``own_`` cover the node itself; others cover its subtree."""

    def __init__(self, pages: Sequence[Page]):
        node_counts = [len(page.tags) for page in pages]
        parents = _concat_page_field(pages, "parents")
        parents = np.where(
            parents < 0,
            -1,
            parents + np.repeat(lengths_to_offsets(node_counts)[:-1], node_counts),
        )
        self.pages = pages
        self.forest = forest = Forest(parents, _concat_page_field(pages, "depths"))
        self.numbers = np.arange(len(parents))
        self.above = np.where(parents < 0, self.numbers, parents)

        self.texts = [text for page in pages for text in page.texts]
        self.own_chars = np.fromiter(map(len, self.texts), np.int64)
        self.own_linked = _concat_page_field(pages, "linked_chars")
        self.chars, self.blocks = forest.gather(self.own_chars), forest.gather(
            np.sign(self.own_chars)
        )
        self.prose = self.chars - forest.gather(self.own_linked)
        self.page_prose = self.prose[forest.roots][forest.trees]

        markup_ids: dict[tuple[str, str], int] = {}
        pairs = (pair for page in pages for pair in zip(page.tags, page.attributes))
        self.markup = np.array(
            [markup_ids.setdefault(pair, len(markup_ids)) for pair in pairs]
        )
        self.group = np.array(
            [_TAG_TO_GROUP_ID.get(tag, _GROUP_IDS["box"]) for tag, _ in markup_ids]
        )[self.markup]
        self.kind = _binned_feature(
            self.group,
            [_GROUP_IDS["paragraph"], _GROUP_IDS["table"], _GROUP_IDS["box"]],
        )
        self.is_named = np.array([bool(attributes) for _, attributes in markup_ids])[
            self.markup
        ]
        self.role = self._believable(
            np.array([infer_role(*pair) for pair in markup_ids])[self.markup]
        )
        self.setting = self.role[forest.nearest(self.role > ROLE_IDS["none"])]
        self.is_aside = self.setting > ROLE_IDS["header"]

    def holds(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its descendants is selected by ``mask``."""
        return self.forest.gather(mask.astype(np.int64)) > 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is selected by ``mask``."""
        return mask[self.forest.nearest(mask)]

    def relation(self, landmarks: np.ndarray) -> CategoricalFeature:
        """Encode each node's relation to its page's landmark: missing, self, descendant, ancestor, before or after."""
        nodes = self.numbers
        landmark = landmarks[self.forest.trees]
        subtree_end = self.forest.gather(nodes, np.maximum)
        is_descendant = (landmark < nodes) & (nodes <= subtree_end[landmark])
        is_ancestor = (nodes < landmark) & (landmark <= subtree_end)
        return (
            np.select(
                [
                    landmark < 0,
                    nodes == landmark,
                    is_descendant,
                    is_ancestor,
                    nodes < landmark,
                ],
                range(5),
                5,
            ),
            6,
        )

    def _believable(self, role: np.ndarray) -> np.ndarray:
        """Remove false positives from the keyword-inferred roles.

        A form, or a container named after its sidebar or tags, may wrap the whole article. Content and header
        roles nested inside boilerplate, such as a comment or an ad, belong to that boilerplate.
        """
        is_article = self.group == _GROUP_IDS["article"]
        is_main_container = (
            (self.prose > 0.6 * self.page_prose)
            | is_article
            | (self.group == _GROUP_IDS["main"])
        )
        wraps_article = (
            is_main_container
            & self.holds(self.group == _GROUP_IDS["headline"])
            & (role > ROLE_IDS["content"])
        )
        role = np.where(
            wraps_article,
            np.where(is_article, ROLE_IDS["content"], ROLE_IDS["none"]),
            role,
        )
        return np.where(
            self.within(role > ROLE_IDS["header"]) & (role <= ROLE_IDS["header"]),
            ROLE_IDS["none"],
            role,
        )


def _find_landmark_nodes(
    nodes: _NodeArrays,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node indices of each page's headline, densest container and article root, or -1 if missing.

    The headline is a top-level heading or a text block that appears in the title. The densest container directly
    holds the most non-link text. The article root is the smallest container with the headline followed by body text.
    """
    forest = nodes.forest
    parent_group = nodes.group[nodes.above]
    text_weight = (nodes.own_chars - nodes.own_linked) * np.where(
        nodes.is_aside, 0.05, 1
    )
    is_container = (nodes.group >= _GROUP_IDS["cell"]) & (nodes.blocks > 1)
    container = forest.nearest(is_container)
    densest = forest.best(np.bincount(container, text_weight, len(container)))

    heading_scores = np.select(
        [parent_group == _GROUP_IDS["headline"], parent_group == _GROUP_IDS["heading"]],
        [3.5, 1.5],
    )
    title_scores = [
        min(len(text), 32) / 32 * (text in page.title)
        for page in nodes.pages
        for text in page.texts
    ]
    penalties = 2 * (nodes.is_aside | (nodes.own_linked > 0)) + (
        nodes.setting == ROLE_IDS["header"]
    )
    penalties = (
        penalties
        + (nodes.own_chars < 16)
        + (forest.gather(text_weight)[container] < 150)
    )
    scores = (nodes.own_chars > 0) * (
        heading_scores + 3 * np.array(title_scores) - 1.3 * penalties
    )
    best_candidate = forest.best(scores)
    headline = np.where(scores[best_candidate] > 0, best_candidate, -1)

    has_body = (
        forest.gather(text_weight * (nodes.numbers > headline[forest.trees])) >= 120
    )
    article_root = forest.nearest(
        (is_container & has_body) | (nodes.group == _GROUP_IDS["article"])
    )[headline]
    return headline, densest, np.where(headline < 0, -1, article_root)


def _build_feature_templates(
    nodes: _NodeArrays,
) -> list[tuple[CategoricalFeature, ...]]:
    """Build the categorical feature crosses. Each combination of values in a cross is one feature."""
    group = nodes.group
    char_counts = nodes.chars
    block_counts = nodes.blocks
    node_type = nodes.kind
    tag: CategoricalFeature = group, len(_GROUP_IDS)
    is_content = nodes.role == ROLE_IDS["content"]
    is_aside = _binary_feature(nodes.is_aside)
    in_article = _binary_feature(nodes.within(is_content))
    is_multi_block = _binary_feature(block_counts > 1)
    link_density = _binned_feature(
        (char_counts - nodes.prose) / np.maximum(char_counts, 1), [0.01, 0.2, 0.5, 0.85]
    )
    has_boilerplate_phrase = [
        0 < len(text) < _BOILERPLATE_MAX_CHARS
        and _BOILERPLATE_PHRASES.search(text.lower())
        for text in nodes.texts
    ]

    # Group siblings with identical markup, such as the comments in a thread or the sections of a split article.
    _, sibling_group = np.unique(nodes.above << 32 | nodes.markup, return_inverse=True)
    is_repeated = (
        (block_counts > 1)
        & (np.bincount(sibling_group, block_counts > 1)[sibling_group] > 1)
        & (group >= _GROUP_IDS["item"])
    )
    is_dominant = (
        2 * np.bincount(sibling_group, nodes.prose)[sibling_group]
        > nodes.prose[nodes.above]
    )
    landmarks = _find_landmark_nodes(nodes)
    headline_relation, densest_relation, article_relation = map(
        nodes.relation, landmarks
    )
    article_root = landmarks[-1][nodes.forest.trees]

    def contains(mask: np.ndarray) -> CategoricalFeature:
        return _binary_feature(nodes.holds(mask))

    return [
        (tag,),
        (tag, article_relation),
        ((nodes.role, len(ROLE_IDS)), in_article),
        ((nodes.setting, len(ROLE_IDS)), node_type),
        (is_aside, in_article),
        (link_density, node_type, is_multi_block),
        (_binned_feature(char_counts, [1, 15, 40, 100, 300, 1000]), node_type),
        (
            _binned_feature(char_counts / np.maximum(block_counts, 1), [20, 60, 150]),
            _binned_feature(block_counts, [2, 4, 10]),
        ),
        (
            _binned_feature(
                nodes.prose / np.maximum(nodes.page_prose, 1),
                [0.03, 0.1, 0.3, 0.6, 0.9, 0.999],
            ),
        ),
        (densest_relation, article_relation),
        (headline_relation, article_relation),
        (
            _binary_feature(
                nodes.within(sibling_group == sibling_group[article_root])
                & nodes.is_named[article_root]
            ),
            article_relation,
        ),
        (link_density, densest_relation, is_multi_block),
        (
            contains(
                (nodes.own_linked > 0) & (group[nodes.above] == _GROUP_IDS["heading"])
            ),
            tag,
        ),
        (
            _binary_feature(is_repeated),
            contains(is_repeated & (group >= _GROUP_IDS["box"])),
            tag,
        ),
        (_binary_feature(is_dominant), node_type, article_relation),
        (
            contains(nodes.is_aside & (nodes.own_chars > 0)),
            is_aside,
            contains(is_content),
        ),
        (
            contains(group == _GROUP_IDS["control"]),
            contains(np.array(has_boilerplate_phrase, bool)),
            node_type,
            _binary_feature(block_counts > 3),
        ),
    ]


def _concat_page_field(pages: Sequence[Page], field_name: str) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(getattr(page, field_name) for page in pages), np.int64
    )


def _binary_feature(values: np.ndarray) -> CategoricalFeature:
    return values.astype(np.int64), 2


def _binned_feature(values: np.ndarray, bin_edges: list[float]) -> CategoricalFeature:
    return np.digitize(values, bin_edges), len(bin_edges) + 1
