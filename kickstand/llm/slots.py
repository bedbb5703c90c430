"""Select the template slot that contains a page's main article."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

from kickstand.llm.markup import CONTAINERS, Page, Role, Token

# Score multiplier for prose in an element that contains the headline or is its sibling.
_HEADLINE_BONUS = 3

# A container with one of these tags is article content, even if the site includes it on every page.
_CONTENT_TAGS = ("h1", "pre", "table", "figure", "blockquote")


class Usage(NamedTuple):
    """Per-page statistics for a role: the amount of non-template prose directly in its elements, and the element count."""

    prose: float
    times: float


def article_blocks(
    page: Page,
    host_usage: Mapping[int, Usage],
    is_template_text: Callable[[Token], bool],
) -> list[Token]:
    """Return the text blocks of a page's article.

    `host_usage` holds the host's per-page averages for roles that are template slots, so a short article or a long
    comment cannot skew the selection. `is_template_text` identifies static text supplied by the template.
    """
    blocks = _filter_boilerplate(page)
    prose = _prose_by_role(blocks)
    token_counts = Counter(token.key for token in page.tokens)
    usage = {
        key: host_usage.get(key, Usage(prose[key], token_counts[key]))
        for key in page.roles
    }
    headlines = {
        block.role
        for block in blocks
        if page.roles[block.role].tag == "h1" and not is_template_text(block)
    }
    core, core_prose = _find_core_container(page, blocks, usage, headlines)
    slot = _expand_core_container(page, core, headlines)

    slot_roles = _with_descendants(page, {slot})
    content_roles = (
        slot_roles if slot_roles & headlines else slot_roles | headlines
    ) - _find_inserted_roles(page, slot, core, host_usage, core_prose)
    blocks = [
        block
        for block in blocks
        if block.role in content_roles
        and (block.prose or page.roles[block.role].in_article)
    ]
    # If template text outweighs the page-specific prose, the host's pages are duplicates of one article, so keep it.
    if sum(block.prose for block in blocks if is_template_text(block)) < core_prose:
        return [block for block in blocks if not is_template_text(block)] or blocks
    return blocks


def _filter_boilerplate(page: Page) -> list[Token]:
    """Return the text blocks that the markup does not flag as boilerplate.

    The flag is ignored on wrappers that contain the headline and most of the prose, such as a page-wide form.
    """
    blocks = [token for token in page.tokens if token.text]
    prose = _subtree_sums(page, _prose_by_role(blocks))
    containers = (
        key
        for key in _roles_containing_tags(page, "h1", "main")
        if page.roles[key].tag in CONTAINERS
    )
    wrappers = {key for key in containers if 2 * prose[key] > prose[0]}
    boilerplate_roles = _with_descendants(
        page, {key for key, role in page.roles.items() if role.is_furniture} - wrappers
    )
    return [block for block in blocks if block.role not in boilerplate_roles]


def _find_core_container(
    page: Page, blocks: list[Token], usage: dict[int, Usage], headlines: set[int]
) -> tuple[int, float]:
    """Return the container with the most prose per element in its own paragraphs, and its total prose.

    Comments and teasers may have more prose in total, but each is in its own small container.
    """
    parents = {role.parent for role in page.roles.values()}
    token_counts = Counter(token.key for token in page.tokens)
    prose = Counter({0: 0})
    for key, n_blocks in Counter(block.role for block in blocks).items():
        role = page.roles[key]
        is_paragraph = (
            key not in parents
            and n_blocks <= token_counts[key]
            and (usage[key].times > 1 or not role.names)
        )
        container = role.parent if is_paragraph else key
        while page.roles[container].tag not in CONTAINERS:
            container = page.roles[container].parent
        prose[container] += usage[key].prose

    headline_ancestors = _with_ancestors(page, headlines)
    headline_parents = {page.roles[key].parent for key in headlines}
    article_roles = _with_descendants(
        page, {key for key in headline_ancestors if page.roles[key].tag == "article"}
    )

    def score_container(key: int) -> tuple[bool, float]:
        bonus = (
            _HEADLINE_BONUS
            if key in headline_ancestors or page.roles[key].parent in headline_parents
            else 1
        )
        return key in article_roles, bonus * prose[key] / max(usage[key].times, 1)

    return (core := max(prose, key=score_container)), prose[core]


def _expand_core_container(page: Page, core: int, headlines: set[int]) -> int:
    """Return the core's enclosing article element, else its parent if that contains the headline, else the core."""
    ancestors = _with_ancestors(page, {core})
    if articles := [
        key
        for key, role in page.roles.items()
        if role.tag == "article" and key in ancestors
    ]:
        return articles[-1]
    while page.roles[core].tag in ("tr", "tbody", "table"):
        core = page.roles[core].parent
    parent = page.roles[core].parent
    has_headline = any(page.roles[key].parent == parent for key in headlines)
    return (
        parent
        if has_headline and page.roles[parent].tag not in ("html", "body")
        else core
    )


def _find_inserted_roles(
    page: Page, slot: int, core: int, host_usage: Mapping[int, Usage], core_prose: float
) -> set[int]:
    """Return the roles within named divs that the template inserts into the slot, or that lie outside the core."""
    slot_roles = _with_descendants(page, {slot})
    core_roles = _with_descendants(page, {core})
    protected_roles = _with_ancestors(page, {core}) | _roles_containing_tags(
        page, *_CONTENT_TAGS
    )

    def is_inserted(key: int, role: Role) -> bool:
        if (
            role.tag != "div"
            or not role.names
            or role.is_content
            or key in protected_roles
        ):
            return False
        return (
            2 * host_usage[key].prose < core_prose
            if key in host_usage
            else not (role.in_article or key in core_roles)
        )

    return _with_descendants(
        page, {key for key in slot_roles if is_inserted(key, page.roles[key])}
    )


def _prose_by_role(blocks: list[Token]) -> Counter:
    prose = Counter()
    for block in blocks:
        prose[block.role] += block.prose
    return prose


def _subtree_sums(page: Page, values: Mapping[int, float]) -> dict[int, float]:
    sums = dict.fromkeys(page.roles, 0) | dict(values)
    for key, role in reversed(page.roles.items()):
        if role.parent is not None:
            sums[role.parent] += sums[key]
    return sums


def _roles_containing_tags(page: Page, *tags: str) -> set[int]:
    return _with_ancestors(
        page, {key for key, role in page.roles.items() if role.tag in tags}
    )


def _with_ancestors(page: Page, roles: set[int]) -> set[int]:
    ancestors: set[int] = set()
    for key in roles:
        while key is not None and key not in ancestors:
            ancestors.add(key)
            key = page.roles[key].parent
    return ancestors


def _with_descendants(page: Page, roles: set[int]) -> set[int]:
    descendants = set(roles)
    for key, role in page.roles.items():
        if role.parent in descendants:
            descendants.add(key)
    return descendants
