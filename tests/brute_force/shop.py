"""Brute-force reference implementations of the jobs on the shop tables."""

from decimal import Decimal
from itertools import pairwise

from tests.brute_force.feeds import (
    compact,
    get_current_state,
    distinct,
    group_by,
    group_changes_by_key,
    hour_of,
    to_epoch_millis,
    read,
    get_text,
)


def _table(t, name):
    return t.changes("shop_feed", topic=f"hub.shop.{name}")


def mirror_with_soft_deletes(t):
    keyed_changes = (c for c in distinct(t.changes("shop_feed")) if c.key is not None)
    for key, history in group_by(
        keyed_changes, lambda c: (c.topic, c.key_text)
    ).items():
        first, last = history[0], history[-1]
        summary = (last.op == "d", last.op, first.commit, last.commit, len(history))
        yield *key, *summary, *last.place, compact(last.image)


def changed_columns(t):
    for c in distinct(t.changes("shop_feed")):
        if c.op == "u" and c.before is not None:
            for name in c.before.keys() | c.after.keys():
                old = get_text(c.before, name)
                new = get_text(c.after, name)
                if old != new:
                    yield c.topic, *c.place, name, c.key_text, c.commit, old, new


def order_lines_price_as_of(t):
    products = group_changes_by_key(_table(t, "products"), "productId")
    for line in distinct(_table(t, "orderdetails")):
        if line.op == "c":
            prior_changes = [
                c
                for c in products[line.field("productId")]
                if c.position < line.position
            ]
            price = (None, None)
            if prior_changes and prior_changes[-1].op != "d":
                price = (
                    prior_changes[-1].field("listPrice", "decimal"),
                    prior_changes[-1].commit,
                )
            ids = (line.field("orderId"), line.field("productId"))
            yield *line.place, *ids, line.commit, line.field(
                "unitPrice", "decimal"
            ), *price


def orphan_rows(t):
    specs, changes = t.specs(), t.changes("shop_feed")
    rows = get_current_state(
        changes, lambda c: None if c.key is None else (c.topic, c.key)
    ).values()
    primary_keys = {
        path: spec["keys"][0] for path, spec in specs.items() if len(spec["keys"]) == 1
    }
    active_keys, deleted_keys = (
        {
            (c.table_path, c.field(primary_keys[c.table_path]))
            for c in subset
            if c.table_path in primary_keys
        }
        for subset in (rows, (c for c in changes if c.op == "d"))
    )
    for c in rows:
        for name, field in specs.get(c.table_path, {"fields": {}})["fields"].items():
            parent = (field["refers_to"], c.field(name))
            if (
                parent[0] in primary_keys
                and parent[1] is not None
                and parent not in active_keys
            ):
                cause = "deleted" if parent in deleted_keys else "never_seen"
                yield c.topic, c.key_text, name, *parent, cause


def resolve_chain(links, node):
    """Return the root reached from a node and its distance, or (None, None) on a cycle."""
    visited = set()
    while node in links:
        if node in visited:
            return None, None
        visited.add(node)
        node = links[node]
    return node, len(visited)


def follow_key_changes(t):
    links = {}
    for changes in group_by(_table(t, "customers"), lambda c: c.position).values():
        old_keys, new_keys = (
            {c.field("customerNumber") for c in changes if c.op == op} - {None}
            for op in "dc"
        )
        links.update(
            {key: max(new_keys - {key}) for key in old_keys if new_keys - {key}}
        )
    return [(old, new, *resolve_chain(links, old)) for old, new in links.items()]


def employee_reporting_chains(t):
    employees = get_current_state(_table(t, "employees"), "employeeId")
    managers = {employee: c.field("managerId") for employee, c in employees.items()}
    links = {
        employee: manager
        for employee, manager in managers.items()
        if manager in managers
    }
    for employee, manager in managers.items():
        root, depth = resolve_chain(links, employee)
        outcome = (
            "ring" if root is None else "top" if managers[root] is None else "broken"
        )
        yield employee, manager, outcome, root, depth


def transaction_conflict_groups(t):
    changes = [c for c in t.changes("shop_feed") if c.txn_id is not None]
    groups_by_txn = {c.txn_id: {c.txn_id} for c in changes}
    for (_, key), key_changes in group_by(changes, lambda c: (c.topic, c.key)).items():
        for a, b in pairwise(key_changes if key is not None else ()):
            smaller, larger = sorted(
                (groups_by_txn[a.txn_id], groups_by_txn[b.txn_id]), key=len
            )
            if smaller is not larger:
                larger |= smaller
                groups_by_txn.update(dict.fromkeys(smaller, larger))
    for group in {id(group): group for group in groups_by_txn.values()}.values():
        group_id = min(group)
        yield from ((txn_id, group_id, len(group)) for txn_id in group)


def stream_change_rates(t):
    by_hour = group_by(t.changes("shop_feed"), lambda c: (c.topic, hour_of(c.commit)))
    for key, changes in by_hour.items():
        yield *key, *(sum(c.op == op for c in changes) for op in "cudr")


def stream_customer_history(t):
    column_types = {
        "displayName": "text",
        "country": "text",
        "creditCap": "decimal",
        "tier": "text",
    }
    for customer_number, history in group_changes_by_key(
        distinct(_table(t, "customers")), "customerNumber"
    ).items():
        versions = [
            (c, next_change)
            for c, next_change in pairwise([*history, None])
            if c.op != "d"
        ]
        for version_no, (c, next_change) in enumerate(versions, start=1):
            values = (
                c.field(name, data_type) for name, data_type in column_types.items()
            )
            yield customer_number, version_no, *values, c.commit, next_change and next_change.commit, next_change is None


def stream_order_totals(t):
    customers = get_current_state(_table(t, "customers"), "customerNumber")
    line_changes = group_changes_by_key(_table(t, "orderdetails"), "orderId")
    for order_id, order in get_current_state(_table(t, "orders"), "orderId").items():
        lines = get_current_state(
            line_changes[order_id], lambda c: c.field("lineNo", "int")
        ).values()
        line_items = [
            (c.field("quantity", "int"), c.field("unitPrice", "decimal")) for c in lines
        ]
        cents = sum(
            quantity * int(price * 100)
            for quantity, price in line_items
            if quantity and price
        )
        customer_number = order.field("customerNumber")
        country = (
            customers[customer_number].field("country", "text")
            if customer_number in customers
            else None
        )
        total = Decimal(f"{cents}e-2")
        yield order_id, order.field("status", "text"), customer_number, country, len(
            lines
        ), total


def stream_orders_with_payments(t):
    orders, payments = (
        group_changes_by_key((c for c in _table(t, name) if c.op == "c"), "orderId")
        for name in ("orders", "payments")
    )
    for order_id, inserts in orders.items():
        order_payments = {
            (c.field("paymentId"), c.commit, c.field("amount", "decimal"))
            for c in payments[order_id]
        }
        for placed_at in {c.commit for c in inserts}:
            candidates = [
                (*payment, to_epoch_millis(payment[1]) - to_epoch_millis(placed_at))
                for payment in order_payments
            ]
            for match in [row for row in candidates if 0 <= row[3] <= 86_400_000] or [
                (None,) * 4
            ]:
                yield order_id, placed_at, *match


def stream_complete_transactions(t):
    boundaries = [r.message for r in t.records("txn_feed")]
    boundaries = [
        marker
        for marker in boundaries
        if get_text(marker, "status") in ("BEGIN", "END")
    ]
    markers = group_changes_by_key(boundaries, lambda marker: get_text(marker, "id"))
    changes = group_changes_by_key(t.changes("shop_feed"), lambda c: c.txn_id)
    for txn_id in markers.keys() | changes.keys():
        end_markers = (
            marker for marker in markers[txn_id] if marker["status"] == "END"
        )
        counts = {
            read(get_text(marker, "event_count"), "bigint") for marker in end_markers
        } - {None}
        expected = max(counts, default=None)
        seen = len({c.txn_order for c in changes[txn_id]} - {None})
        status = (
            "open"
            if expected is None
            else "complete" if seen >= expected else "incomplete"
        )
        yield txn_id, status, expected, seen, len({c.topic for c in changes[txn_id]})
