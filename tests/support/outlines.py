"""Builders for small activity hierarchies and request logs from dotted outline codes."""

from tests.support.tables import Rows


def outline(*codes: str, **columns: object) -> Rows:
    """Build one plan's activities, each a child of the latest earlier row with its parent code."""
    node_by_code, rows = {}, []
    for index, code in enumerate(codes):
        hierarchy_fields = {
            "mer_node": 100 + index,
            "mer_parent": node_by_code.get(code.rpartition(".")[0]),
        }
        rows.append(
            {
                "m_id": index,
                "mer_name": "plan",
                "mer_code": code,
                **hierarchy_fields,
                **columns,
            }
        )
        node_by_code[code] = hierarchy_fields["mer_node"]
    return rows


def make_request(kind: str, code: str, **overrides: object) -> dict:
    """Build a request for a plan activity. For ``add_node``, the code's prefix gives the parent."""
    parent = {"other_name": "plan", "other_code": code.rpartition(".")[0]}
    request = {"kind": kind, "mer_name": "plan", "mer_code": code}
    return request | (parent if kind == "add_node" else {}) | overrides


def assign_request_ids(*requests: dict) -> Rows:
    return [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(requests)
    ]
