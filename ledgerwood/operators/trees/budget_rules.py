"""Rules for applying a single funding request to an activity's budget and its ancestors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple


class FundingDecision(NamedTuple):
    """The result of a funding request. ``obstacle`` is the rejection reason, if any.

    ``top_node`` is the highest activity that the request changed, and ``top_fin`` is its budget.
    ``on_credit`` also records the required slack in ``needed`` and the consumed slack in ``drawn``.
    """

    obstacle: str | None = None
    headroom: Decimal | None = None
    granted: Decimal | None = None
    ancestors_raised: int = 0
    top_node: int | None = None
    top_fin: Decimal | None = None
    needed: Decimal | None = None
    drawn: Decimal | None = None


@dataclass(eq=False)
class Budget:
    """An activity's budget, linked to its parent's budget."""

    fixed: bool
    fin: Decimal | None
    children_sum: Decimal = Decimal(0)
    child_count: int = 0
    node: int | None = None
    parent: "Budget | None" = None
    # Minimum and maximum amounts assigned so far.
    lowest: Decimal | None = None
    highest: Decimal | None = None

    def ancestors(self) -> Iterator["Budget"]:
        """Yield ancestor budgets, nearest first, visiting each once even if there is a cycle."""
        visited, ancestor = {self}, self.parent
        while ancestor and ancestor not in visited:
            yield ancestor
            visited.add(ancestor)
            ancestor = ancestor.parent

    def loops(self) -> bool:
        *_, last_node = self, *self.ancestors()
        return last_node.parent is not None

    def cap(self) -> Decimal | None:
        """Return this budget's limit, as ``budgets.budget_cap`` computes it for a whole table."""
        ceiling = (
            self if self.fixed else next((a for a in self.ancestors() if a.fixed), None)
        )
        if ceiling is None or ceiling.fin is None:
            return None
        sibling_sum = (
            ceiling.children_sum - (self.fin or 0) if ceiling is self.parent else 0
        )
        return ceiling.fin - sibling_sum

    def headroom(self) -> Decimal | None:
        """Sum the ancestors' slack through the nearest fixed one, as in ``budgets.headroom``."""
        slack = Decimal(0)
        for ancestor in self.ancestors():
            slack += (ancestor.fin or 0) - ancestor.children_sum
            if ancestor.fixed:
                return slack
        return None

    def lift_derived_ancestors(self) -> int:
        raised_count = 0
        for ancestor in self.ancestors():
            if ancestor.fixed or (ancestor.fin or 0) >= ancestor.children_sum:
                break
            ancestor.assign(ancestor.children_sum)
            raised_count += 1
        return raised_count

    def assign(self, fin: Decimal) -> None:
        if self.parent:
            self.parent.children_sum += fin - (self.fin or 0)
        self.fin = fin
        self.lowest = fin if self.lowest is None else min(self.lowest, fin)
        self.highest = fin if self.highest is None else max(self.highest, fin)


FundingRule = Callable[[Budget, Decimal], FundingDecision]


def cover(target: Budget, fin: Decimal) -> FundingDecision:
    """Set a budget and raise its ancestors to cover it. Reject if a fixed root would be raised."""
    updates = [(target, fin)]
    delta = fin - (target.fin or 0)
    for ancestor in target.ancestors():
        required_amount = ancestor.children_sum + delta
        if ancestor.fin is None or required_amount <= ancestor.fin:
            break
        if ancestor.fixed and ancestor.parent is None:
            return FundingDecision("would_raise_fixed_root")
        updates.append((ancestor, required_amount))
        delta = required_amount - ancestor.fin
    for budget, amount in updates:
        budget.assign(amount)
    return FundingDecision(top_node=budget.node, top_fin=amount)


def fund_up_to_cap(target: Budget, fin: Decimal) -> FundingDecision:
    cap = target.cap()
    return (
        FundingDecision("over_cap")
        if cap is not None and fin > cap
        else cover(target, fin)
    )


def fund_within_ceilings(target: Budget, fin: Decimal) -> FundingDecision:
    """Set a budget unless that raises or newly exceeds a fixed ceiling, and report the headroom."""
    headroom = target.headroom()
    delta = fin - (target.fin or 0)
    if delta > 0 and (target.fixed or (headroom is not None and delta > headroom)):
        return FundingDecision("over_ceiling", headroom)
    if delta < 0 and target.fixed and target.child_count and fin < target.children_sum:
        return FundingDecision("below_children", headroom)
    target.assign(fin)
    if delta > 0:
        target.lift_derived_ancestors()
    return FundingDecision(headroom=headroom)


def fund_from_headroom(target: Budget, fin: Decimal | None) -> FundingDecision:
    """Fund a new activity with ``fin``, capped at the available headroom."""
    headroom = target.headroom()
    if fin is None:
        return FundingDecision(headroom=headroom)
    target.assign(fin if headroom is None else min(fin, max(headroom, Decimal(0))))
    raised_count = target.lift_derived_ancestors() if target.fin > 0 else 0
    return FundingDecision(
        headroom=headroom, granted=target.fin, ancestors_raised=raised_count
    )


def on_credit(
    fund: FundingRule, target: Budget, fin: Decimal | None
) -> FundingDecision:
    """Apply ``fund`` speculatively, assuming that a ceiling above the path has enough slack.

    The reported headroom excludes that slack. If the path already contains a fixed ancestor, the
    decision is final and ``drawn`` is null.
    """
    path = [target, *target.ancestors()]
    if any(ancestor.fixed for ancestor in path[1:]):
        return fund(target, fin)
    virtual_ceiling = path[-1].parent = Budget(fixed=True, fin=Decimal(0))
    local_headroom = target.headroom()
    delta = (fin or 0) - (target.fin or 0)
    virtual_ceiling.fin = delta - local_headroom
    decision = fund(target, fin)
    path[-1].parent = None
    required_slack = (
        virtual_ceiling.fin if delta > 0 and decision.obstacle is None else None
    )
    return decision._replace(
        headroom=local_headroom,
        needed=required_slack,
        drawn=virtual_ceiling.children_sum,
    )
