"""Helpers for comparing forests while ignoring the ids generated for new activities and links."""

from collections import Counter, defaultdict

from ledgerwood.operators.trees.forest import Forest
from ledgerwood.sources.store import Store
from tests.support.plain_trees import PlainForest
from tests.support.tables import Rows, collect_rows

_VALUE_COLUMNS = (
    "mer_name",
    "mer_code",
    "cp",
    "year_start",
    "year_stop",
    "fin",
    "type_fin",
)


def read_stored_forest(store: Store) -> Forest:
    return Forest(store.read("activities"), store.read("activity_members"))


def _canonicalize_forest(
    nodes: Rows, links: Rows, input_ids: dict[str, set]
) -> Counter:
    """Return a multiset of activities and links, identifying new ones by content instead of id."""
    by_node = {node["mer_node"]: node for node in nodes}

    def get_canonical_key(mer_node: int | None) -> object:
        node = by_node.get(mer_node)
        if node is None or mer_node in input_ids["mer_node"]:
            return mer_node
        return get_canonical_key(node["mer_parent"]), *(
            node[column] for column in _VALUE_COLUMNS
        )

    members = defaultdict(Counter)
    for link in links:
        mtu_id = link["mtu_id"] if link["mtu_id"] in input_ids["mtu_id"] else "new"
        members[link["mer_id"]][mtu_id, link["usr_id"]] += 1
    node_counts = Counter(
        (
            node["m_id"] if node["m_id"] in input_ids["m_id"] else "new",
            get_canonical_key(node["mer_node"]),
            get_canonical_key(node["mer_parent"]),
            *(node[column] for column in _VALUE_COLUMNS),
            frozenset(members.pop(node["m_id"], {}).items()),
        )
        for node in nodes
    )
    return node_counts + Counter(
        (mer_id, frozenset(orphans.items())) for mer_id, orphans in members.items()
    )


def assert_same_forest(forest: Forest, reference: PlainForest) -> None:
    nodes = collect_rows(forest.activities)
    links = collect_rows(forest.links)
    for rows, key in ((nodes, "m_id"), (nodes, "mer_node"), (links, "mtu_id")):
        assert len({row[key] for row in rows} - {None}) == len(rows), f"{key} is no key"
    actual = _canonicalize_forest(nodes, links, reference.input_ids)
    expected = _canonicalize_forest(
        reference.nodes, reference.links, reference.input_ids
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected {extra[:2]}, missing {missing[:2]}"
