"""Apply one batch of mixed requests sequentially to the paths and memberships they reference."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter

from ledgerwood.operators.trees.budget_rules import Budget, fund_up_to_cap
from ledgerwood.operators.trees.forest import FIXED
from ledgerwood.operators.trees.inserts import clamp_years_to_parent
from ledgerwood.operators.trees.seating import MembershipState
from ledgerwood.sources.schemas import SCHEMAS

PATH, SEAT, CALL = range(3)

_ACTIVITY_COLUMNS = SCHEMAS["activities"].names
_STATE_COLUMNS = ("children_sum", "child_count", "bereft")
_CHANGE_COLUMNS = (*_STATE_COLUMNS, "fin", "mark", "marked_by")


@dataclass(eq=False, kw_only=True)
class _Activity(Budget):
    row: dict
    # Only the children loaded in this task.
    children: set["_Activity"] = field(default_factory=set)
    bereft: bool = False
    mark: str | None = None
    # ID of the request that set the removal marker.
    marked_by: int | None = None

    @property
    def m_id(self) -> int:
        return self.row["m_id"]

    def is_gone(self) -> bool:
        return any(node.mark for node in (self, *self.ancestors()))

    def adopt(self, child: "_Activity") -> "_Activity":
        child.parent = self
        self.children.add(child)
        return child


class _RequestRejected(Exception):
    """Raised when a request is rejected without changes. The message is the reason."""


def _require(condition: object, reason: str) -> None:
    if not condition:
        raise _RequestRejected(reason)


class _RequestHandler:
    """Provides one method per request kind, which returns or raises the rejection reason, if any."""

    def __init__(self):
        self.activities: dict[int, _Activity] = {}
        self.seating = MembershipState()
        self._by_key: dict[tuple, list[_Activity]] = defaultdict(list)

    def enter(self, row: dict, **state) -> _Activity:
        row = {name: row[name] for name in _ACTIVITY_COLUMNS}
        activity = _Activity(row["type_fin"] == FIXED, row["fin"], row=row, **state)
        self.activities[row["mer_node"]] = activity
        key = row["mer_name"], row["mer_code"]
        if None not in key:
            self._by_key[key].append(activity)
        return activity

    def _insert(self, row: dict, parent: _Activity) -> _Activity:
        parent.child_count += 1
        parent.children_sum += row["fin"] or 0
        return parent.adopt(self.enter(row | {"mer_parent": parent.row["mer_node"]}))

    def _find(
        self, name: str, code: str, is_ambiguous: bool
    ) -> tuple[str, _Activity | None]:
        matches = self._by_key[name, code] = [
            a for a in self._by_key[name, code] if not a.is_gone()
        ]
        if is_ambiguous or len(matches) > 1:
            return "ambiguous", None
        return ("ok", matches[0]) if matches else ("not_found", None)

    def _target(self, request: tuple) -> _Activity:
        status, target = self._find(request.mer_name, request.mer_code, request.crowded)
        _require(target, f"activity_{status}")
        _require(request.obstacle is None, request.obstacle)
        return target

    def add_node(self, request: tuple) -> None:
        status, _ = self._find(request.mer_name, request.mer_code, request.crowded)
        _require(status == "not_found", "exists")
        status, parent = self._find(
            request.other_name, request.other_code, request.other_crowded
        )
        _require(status != "ambiguous", "parent_ambiguous")
        row = request._asdict()
        if parent is None:
            self.enter(row)
            return
        row |= clamp_years_to_parent(row, parent.row)
        if request.fin is not None and parent.cap() is not None:
            row["fin"] = min(request.fin, parent.cap())
        child = self._insert(row, parent)
        if any(user is not None for user in self.seating.users(parent.m_id)):
            self.seating.move(parent.m_id, child.m_id)

    def delete_node(self, request: tuple) -> None:
        target = self._target(request)
        _require(not target.loops(), "ancestors_loop")
        target.mark, target.marked_by = "dropped", request.request_id
        if parent := target.parent:
            parent.bereft = True
            parent.children.remove(target)
            parent.child_count -= 1
            parent.children_sum -= target.fin or 0
            if parent.child_count == 1:
                only_child = parent.children.pop()
                only_child.mark, only_child.marked_by = "folded", request.request_id
                parent.child_count, parent.children_sum = (
                    only_child.child_count,
                    only_child.children_sum,
                )
                self.seating.move(only_child.m_id, parent.m_id)
                for child in only_child.children:
                    parent.adopt(child)

    def set_budget(self, request: tuple) -> str | None:
        target = self._target(request)
        if request.fin is None:
            return "no_amount"
        return (
            "ancestors_loop"
            if target.loops()
            else fund_up_to_cap(target, request.fin).obstacle
        )

    def add_member(self, request: tuple) -> None:
        leaf = self._target(request)
        _require(not leaf.child_count, "not_leaf")
        _require(request.usr_id not in self.seating.users(leaf.m_id), "already_member")
        if self.seating.users(leaf.m_id):
            _require(
                None not in (request.fin, leaf.fin) and request.fin < leaf.fin,
                "too_large",
            )
            new_children, cap = [], leaf.cap()
            for offset, share in enumerate((leaf.fin - request.fin, request.fin)):
                fin = share if cap is None else min(share, cap)
                ids = {
                    "m_id": request.m_id + offset,
                    "mer_node": request.mer_node + offset,
                }
                code = f"{request.mer_code}.{offset + 1}"
                new_children.append(
                    self._insert(leaf.row | ids | {"mer_code": code, "fin": fin}, leaf)
                )
            self.seating.move(leaf.m_id, new_children[0].m_id)
            leaf = new_children[1]
        else:
            self.set_budget(request)
        self.seating.add(leaf.m_id, request.usr_id, request.mtu_id)

    def remove_member(self, request: tuple) -> str | None:
        leaf = self._target(request)
        return (
            "not_leaf"
            if leaf.child_count
            else self.seating.remove(leaf.m_id, request.usr_id)
        )

    def replace_member(self, request: tuple) -> str | None:
        return self.seating.replace(
            self._target(request).m_id, request.usr_id, request.new_usr_id
        )

    def move_members(self, request: tuple) -> None:
        source = self._target(request)
        status, destination = self._find(
            request.other_name, request.other_code, request.other_crowded
        )
        _require(destination, f"destination_{status}")
        self.seating.move(source.m_id, destination.m_id)


def take_turns(rows: Iterator[tuple]) -> Iterator[dict]:
    """Consume path, membership and request rows, in that order; yield outcomes and changed rows."""
    handler = _RequestHandler()
    get_state = attrgetter(*_CHANGE_COLUMNS)
    initial_states = {}
    for role, records in groupby(rows, attrgetter("role")):
        for record in records:
            if role == PATH:
                handler.enter(
                    record._asdict(),
                    **{name: getattr(record, name) for name in _STATE_COLUMNS},
                )
            elif role == SEAT:
                handler.seating.load(record.m_id, record.usr_id)
            else:
                try:
                    reason = getattr(handler, record.kind)(record)
                except _RequestRejected as exc:
                    reason = str(exc)
                yield {"request_id": record.request_id, "obstacle": reason}
        if role == PATH:
            for activity in handler.activities.values():
                initial_states[activity] = get_state(activity)
                if parent := handler.activities.get(activity.row["mer_parent"]):
                    parent.adopt(activity)
    for activity in handler.activities.values():
        if (state := get_state(activity)) != initial_states.get(activity):
            yield activity.row | dict(zip(_CHANGE_COLUMNS, state))
    yield from handler.seating.changes()
