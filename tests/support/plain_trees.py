"""Naive reference implementation of the tree operations, applying requests sequentially."""

from decimal import Decimal
from itertools import count

from tests.support.tables import Rows, read_rows


def _code_sort_key(node: dict) -> tuple:
    return len(node["mer_code"] or ""), node["mer_code"] or "", node["m_id"]


class PlainForest:
    def __init__(self, data_dir: str):
        self.by_node = {
            row["mer_node"]: row for row in read_rows(data_dir, "activities")
        }
        self.links = read_rows(data_dir, "activity_members")
        self.persons = read_rows(data_dir, "persons")
        self.log = sorted(
            read_rows(data_dir, "activity_requests"), key=lambda r: r["request_id"]
        )
        self.new_ids = count(10**15)
        self.new_nodes = count(10**15)
        # Cap overrides for leaves whose split uses earlier amounts rather than the current ones.
        self.caps = {}
        rows_by_key = {"m_id": self.nodes, "mer_node": self.nodes, "mtu_id": self.links}
        self.input_ids = {
            key: {row[key] for row in rows} for key, rows in rows_by_key.items()
        }

    @property
    def nodes(self) -> Rows:
        return list(self.by_node.values())

    def requests(self, *kinds: str) -> Rows:
        return [request for request in self.log if request["kind"] in kinds]

    def matches(self, request: dict, prefix: str = "mer") -> Rows:
        key = request[f"{prefix}_name"], request[f"{prefix}_code"]
        return [
            n
            for n in self.nodes
            if (n["mer_name"], n["mer_code"]) == key and None not in key
        ]

    def target(self, request: dict, prefix: str = "mer") -> dict | None:
        matches = self.matches(request, prefix)
        return matches[0] if len(matches) == 1 else None

    def user(self, login: str | None) -> int | None:
        person_ids = [p["person_id"] for p in self.persons if p["user_name"] == login]
        return person_ids[0] if len(person_ids) == 1 and login is not None else None

    def parent(self, node: dict) -> dict | None:
        return self.by_node.get(node["mer_parent"])

    def children(self, node: dict) -> Rows:
        return [n for n in self.nodes if n["mer_parent"] == node["mer_node"]]

    def total(self, node: dict) -> Decimal:
        return sum(child["fin"] or 0 for child in self.children(node))

    def ancestors(self, node: dict) -> Rows:
        path = [node]
        while (ancestor := self.parent(path[-1])) and ancestor not in path:
            path.append(ancestor)
        return path[1:]

    def loops(self, node: dict) -> bool:
        return self.parent([node, *self.ancestors(node)][-1]) is not None

    def links_of(self, node: dict) -> Rows:
        return [link for link in self.links if link["mer_id"] == node["m_id"]]

    def users_of(self, node: dict) -> list:
        return [link["usr_id"] for link in self.links_of(node)]

    def outline(self, *columns: str) -> Rows:
        return [
            {
                "link_count": len(self.links_of(node)),
                **{name: node[name] for name in columns},
            }
            for node in self.nodes
        ]

    def cap(self, node: dict) -> Decimal | None:
        for distance, ancestor in enumerate([node, *self.ancestors(node)]):
            if ancestor["type_fin"] == 1:
                if distance == 1 and ancestor["fin"] is not None:
                    return ancestor["fin"] - self.total(ancestor) + (node["fin"] or 0)
                return ancestor["fin"]
        return None

    def hand_over(self, source: dict, destination: dict) -> int:
        source_links = self.links_of(source)
        for link in source_links:
            link["mer_id"] = destination["m_id"]
        return len(source_links)

    def insert(self, template: dict, parent: dict | None, **overrides) -> dict:
        columns = (
            "mer_name",
            "mer_code",
            "cp",
            "year_start",
            "year_stop",
            "fin",
            "type_fin",
        )
        m_id = next(self.new_ids)
        mer_node = next(self.new_nodes)
        node = {name: template[name] for name in columns} | overrides
        node |= {
            "m_id": m_id,
            "mer_node": mer_node,
            "mer_parent": parent and parent["mer_node"],
        }
        self.by_node[mer_node] = node
        return node

    def add_node(self, request: dict) -> dict:
        columns = ("year_start", "year_stop", "fin")
        report = {
            "request_id": request["request_id"],
            "links_moved": 0,
            **dict.fromkeys(columns),
        }
        if self.matches(request):
            return report | {"outcome": "exists"}
        if len(self.matches(request, "other")) > 1:
            return report | {"outcome": "ambiguous"}
        parent = self.target(request, "other")
        values = {name: request[name] for name in columns}
        if parent:
            start = parent["year_start"]
            stop = parent["year_stop"]
            for name in (
                ("year_start", "year_stop") if None not in (start, stop) else ()
            ):
                if values[name] is None or not start <= values[name] <= stop:
                    values[name] = parent[name]
            if None not in (values["fin"], self.cap(parent)):
                values["fin"] = min(values["fin"], self.cap(parent))
        node = self.insert(request, parent, **values)
        if parent and set(self.users_of(parent)) - {None}:
            report["links_moved"] = self.hand_over(parent, node)
        return report | values | {"outcome": "child" if parent else "root"}

    def add_within_ceilings(self, request: dict) -> dict:
        report = {
            "request_id": request["request_id"],
            "headroom": None,
            "ancestors_raised": 0,
        }
        parent = self.target(request, "other")
        if parent and self.loops(parent) and not self.matches(request):
            return report | {"outcome": "looped", "fin": None}
        add_report = self.add_node(request | {"fin": None} if parent else request)
        if add_report["outcome"] != "child":
            return report | {name: add_report[name] for name in ("outcome", "fin")}
        child, fin = self.nodes[-1], request["fin"]
        headroom = self.headroom(child)
        child["fin"] = fin if None in (fin, headroom) else min(fin, max(headroom, 0))
        report["ancestors_raised"] = self.lift(child) if (child["fin"] or 0) > 0 else 0
        return report | {"outcome": "child", "headroom": headroom, "fin": child["fin"]}

    def headroom(self, node: dict) -> Decimal | None:
        path = self.ancestors(node)
        budget_types = [ancestor["type_fin"] for ancestor in path]
        ceiling_path = path[: budget_types.index(1) + 1] if 1 in budget_types else []
        return (
            sum((a["fin"] or 0) - self.total(a) for a in ceiling_path)
            if ceiling_path
            else None
        )

    def lift(self, node: dict) -> int:
        for raised_count, parent in enumerate([*self.ancestors(node), None]):
            if (
                not parent
                or parent["type_fin"] == 1
                or (parent["fin"] or 0) >= self.total(parent)
            ):
                return raised_count
            parent["fin"] = self.total(parent)

    def roll_up(self) -> None:
        for node in reversed(self.top_down()):
            is_in_cycle = self.parent([node, *self.ancestors(node)][-1]) is node
            if node["type_fin"] == 0 and self.children(node) and not is_in_cycle:
                node["fin"] = self.total(node)

    def set_budget(self, request: dict) -> bool:
        node, fin = self.target(request), request["fin"]
        if not node or fin is None or self.loops(node):
            return False
        if self.cap(node) is not None and fin > self.cap(node):
            return False
        snapshot = [
            (path_node, path_node["fin"]) for path_node in [node, *self.ancestors(node)]
        ]
        node["fin"] = fin
        for ancestor in self.ancestors(node):
            if ancestor["fin"] is None or ancestor["fin"] >= self.total(ancestor):
                break
            if ancestor["type_fin"] == 1 and not self.parent(ancestor):
                for path_node, old_fin in snapshot:
                    path_node["fin"] = old_fin
                return False
            ancestor["fin"] = self.total(ancestor)
        return True

    def set_budget_within_ceilings(self, request: dict) -> tuple[Decimal | None, str]:
        node, fin = self.target(request), request["fin"]
        if not node or fin is None or self.loops(node):
            return None, "invalid"
        headroom = self.headroom(node)
        old_fin = node["fin"] or 0
        is_fixed = node["type_fin"] == 1
        if fin > old_fin and (
            is_fixed or headroom is not None and fin - old_fin > headroom
        ):
            return headroom, "over_ceiling"
        if (
            fin < old_fin
            and is_fixed
            and self.children(node)
            and fin < self.total(node)
        ):
            return headroom, "below_children"
        node["fin"] = fin
        if fin > old_fin:
            self.lift(node)
        return headroom, "applied"

    def link(self, node: dict, user: int) -> None:
        self.links.append(
            {"mtu_id": next(self.new_ids), "mer_id": node["m_id"], "usr_id": user}
        )

    def add_member(self, request: dict, leaf: dict | None = None) -> bool:
        leaf = leaf or self.target(request)
        user, fin = self.user(request["user_name"]), request["fin"]
        if (
            not leaf
            or user is None
            or self.children(leaf)
            or user in self.users_of(leaf)
        ):
            return False
        if not self.links_of(leaf):
            self.set_budget(request)
        elif None in (fin, leaf["fin"]) or fin >= leaf["fin"]:
            return False
        else:
            code = leaf["mer_code"]
            cap = self.caps.get(leaf["m_id"], self.cap(leaf))
            remainder, fin = (
                x if cap is None else min(x, cap) for x in (leaf["fin"] - fin, fin)
            )
            self.hand_over(
                leaf, self.insert(leaf, leaf, mer_code=f"{code}.1", fin=remainder)
            )
            leaf = self.insert(leaf, leaf, mer_code=f"{code}.2", fin=fin)
        self.link(leaf, user)
        return True

    def remove_member(self, request: dict) -> bool:
        node = self.target(request)
        user = self.user(request["user_name"])
        if (
            not node
            or user is None
            or self.children(node)
            or user not in self.users_of(node)
        ):
            return False
        self.links = [
            k for k in self.links if (k["mer_id"], k["usr_id"]) != (node["m_id"], user)
        ]
        return True

    def replace_member(self, request: dict) -> bool:
        node = self.target(request)
        old = self.user(request["user_name"])
        new = self.user(request["new_user_name"])
        if (
            None in (node, old, new)
            or old not in self.users_of(node)
            or new in self.users_of(node)
        ):
            return False
        for link in self.links_of(node):
            if link["usr_id"] == old:
                link["usr_id"] = new
        return True

    def move_members(self, request: dict) -> bool:
        endpoints = self.target(request), self.target(request, "other")
        if all(endpoints):
            self.hand_over(*endpoints)
        return all(endpoints)

    def fold(self, node: dict) -> None:
        for child in self.children(node):
            child["mer_parent"] = node["mer_parent"]
        self.hand_over(node, self.parent(node))
        del self.by_node[node["mer_node"]]

    def top_down(self) -> Rows:
        return sorted(self.nodes, key=lambda node: len(self.ancestors(node)))

    def recode(self, node: dict, segment: object = None) -> None:
        segment = segment or (node["mer_code"] or "").split(".")[-1]
        node["mer_code"] = f"{self.parent(node)['mer_code'] or ''}.{segment}"

    def delete(self, targets: list[dict | None]) -> bool:
        targets = [node for node in targets if node and not self.loops(node)]
        to_delete = [
            n for n in self.nodes if any(a in targets for a in [n, *self.ancestors(n)])
        ]
        for node in to_delete:
            self.links = [link for link in self.links if link["mer_id"] != node["m_id"]]
            del self.by_node[node["mer_node"]]
        affected_parent_ids = {node["mer_parent"] for node in to_delete}
        for parent in reversed(self.top_down()):
            if (
                parent["mer_node"] in affected_parent_ids
                and len(self.children(parent)) == 1
            ):
                self.fold(self.children(parent)[0])
        self.renumber_under(affected_parent_ids)
        return bool(targets)

    def renumber_under(self, parent_ids: set) -> None:
        positions = {
            child["m_id"]: position
            for parent in self.nodes
            if parent["mer_node"] in parent_ids
            for position, child in enumerate(
                sorted(self.children(parent), key=_code_sort_key), 1
            )
        }
        for node in self.top_down():
            if any(
                ancestor["mer_node"] in parent_ids for ancestor in self.ancestors(node)
            ):
                self.recode(node, positions.get(node["m_id"]))

    def promote(self) -> None:
        to_remove = [
            node
            for node in self.top_down()
            if self.parent(node) and not self.loops(node) and self.children(node)
            if self.children(self.parent(node)) == [node]
        ]
        promoted = [
            n for n in self.top_down() if any(a in to_remove for a in self.ancestors(n))
        ]
        for node in to_remove:
            self.fold(node)
        for node in promoted:
            if node not in to_remove:
                self.recode(node)

    def apply(self, request: dict) -> bool:
        """Apply any mutating request and return whether it took effect."""
        if request["kind"] == "add_node":
            return self.add_node(request)["outcome"] in ("root", "child")
        return getattr(self, request["kind"])(request)


class ReferenceReplay(PlainForest):
    """Replay a mixed request log sequentially, deferring only renumbering until the end."""

    def __init__(self, data_dir: str):
        super().__init__(data_dir)
        self.bereft = set()

    def renumber_under(self, parent_ids: set) -> None:
        self.bereft |= parent_ids

    def delete_node(self, request: dict) -> bool:
        return self.delete([self.target(request)])

    def replay(self, log: Rows) -> dict[int, bool]:
        applied_by_id = {
            r["request_id"]: self.apply(r) for r in log if r["kind"] != "lookup"
        }
        super().renumber_under(self.bereft)
        return applied_by_id
