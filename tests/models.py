"""Plain-Python sequential models of the write jobs, for comparison in tests.

Each model walks the commands one at a time in seq order, exactly as a single
request handler would, over tables given as lists of dicts.
"""

from decimal import Decimal


def fold(text):
    return None if text is None else text.rstrip(" ").lower()


def distinct_rows(rows):
    seen, out = set(), []
    for r in rows:
        key = tuple(sorted(r.items(), key=lambda kv: kv[0]))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def order_totals(order_item, menu_dish):
    price = {d["dish_id"]: d["price"] for d in menu_dish}
    totals = {}
    for line in distinct_rows(order_item):
        q = line["quantity"]
        if q is None or q < 1 or line["dish_id"] not in price:
            continue
        p = price[line["dish_id"]]
        if p is None:
            continue
        totals[line["order_id"]] = totals.get(line["order_id"], Decimal(0)) + q * p
    return totals


def place_orders(commands, guest, employee, menu_dish, guest_order, order_item):
    customers = {g["customer_id"] for g in guest}
    employees = {e["employee_id"] for e in employee}
    dishes = {d["dish_id"] for d in menu_dish}
    next_order = max([o["order_id"] for o in guest_order], default=0)
    next_line = max([i["order_item_id"] for i in order_item], default=0)
    out, lines = {}, []
    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["gate"] is not None:
            out[c["seq"]] = (c["gate"], None, None)
        elif c["customer_id"] not in customers or c["employee_id"] not in employees:
            out[c["seq"]] = (404, None, None)
        elif any(i["dish_id"] not in dishes for i in c["items"]):
            out[c["seq"]] = (404, None, None)
        else:
            next_order += 1
            for item in c["items"]:
                next_line += 1
                lines.append((next_line, next_order, item["dish_id"], item["quantity"]))
            out[c["seq"]] = (201, next_order, len(c["items"]))
    return out, lines


def settle_payments(commands, guest_order, order_item, menu_dish, payment):
    orders = {o["order_id"] for o in guest_order}
    paid = {p["order_id"] for p in payment}
    totals = order_totals(order_item, menu_dish)
    next_id = max([p["payment_id"] for p in payment], default=0)
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        total = totals.get(c["order_id"], Decimal(0))
        if c["gate"] is not None:
            out[c["seq"]] = (c["gate"], None, None, None, None)
        elif c["order_id"] not in orders:
            out[c["seq"]] = (404, None, None, None, None)
        elif c["order_id"] in paid:
            out[c["seq"]] = (409, None, None, None, None)
        elif total <= 0:
            out[c["seq"]] = (400, None, None, None, None)
        elif total > Decimal("99999999.99"):
            out[c["seq"]] = (500, None, None, None, None)
        else:
            next_id += 1
            paid.add(c["order_id"])
            out[c["seq"]] = (201, next_id, c["order_id"], total, c["method"])
    return out


def reserve_tables(commands, guest, dining_table, reservation):
    customers = {g["customer_id"] for g in guest}
    status = {t["table_id"]: t["status"] for t in dining_table}
    next_id = max([r["reservation_id"] for r in reservation], default=0)
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["gate"] is not None:
            out[c["seq"]] = (c["gate"], None, None, None)
        elif c["customer_id"] not in customers or c["table_id"] not in status:
            out[c["seq"]] = (404, None, None, None)
        elif status[c["table_id"]] != "Available":
            out[c["seq"]] = (409, None, None, None)
        else:
            next_id += 1
            status[c["table_id"]] = "Reserved"
            out[c["seq"]] = (201, next_id, c["table_id"], c["customer_id"])
    return out, status


def register_customers(commands, guest):
    phones = {fold(g["phone"]) for g in guest if g["phone"] is not None}
    emails = {fold(g["email"]) for g in guest if g["email"] is not None}
    next_id = max([g["customer_id"] for g in guest], default=0)
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        p = fold(c["phone"] or None)
        e = fold(c["email"] or None)
        if c["gate"] is not None:
            out[c["seq"]] = (c["gate"], None, None)
        elif p is not None and p in phones:
            out[c["seq"]] = (409, "phone", None)
        elif e is not None and e in emails:
            out[c["seq"]] = (409, "email", None)
        else:
            next_id += 1
            if p is not None:
                phones.add(p)
            if e is not None:
                emails.add(e)
            out[c["seq"]] = (201, None, next_id)
    return out


def assign_shifts(commands, employee, shift):
    employees = {e["employee_id"] for e in employee}
    held = {}
    for s in shift:
        held.setdefault(s["employee_id"], []).append((s["shift_id"], s["start_time"], s["end_time"]))
    next_id = max([s["shift_id"] for s in shift], default=0)
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["gate"] is not None:
            out[c["seq"]] = (c["gate"], None, None)
            continue
        if c["employee_id"] not in employees:
            out[c["seq"]] = (404, None, None)
            continue
        mine = held.setdefault(c["employee_id"], [])
        hits = [sid for sid, s, e in mine if s < c["end_time"] and c["start_time"] < e]
        if hits:
            out[c["seq"]] = (409, None, min(hits))
        else:
            next_id += 1
            mine.append((next_id, c["start_time"], c["end_time"]))
            out[c["seq"]] = (201, next_id, None)
    return out


def needs_by_order(order_item, menu_dish, ingredient):
    known = {i["ingredient_id"] for i in ingredient}
    recipe = {d["dish_id"]: sorted({x for x in (d["ingredient_ids"] or []) if x is not None and x in known})
              for d in menu_dish}
    needs = {}
    for line in distinct_rows(order_item):
        q = line["quantity"]
        if q is None or q < 1:
            continue
        per = needs.setdefault(line["order_id"], {})
        for ing in recipe.get(line["dish_id"], []):
            per[ing] = per.get(ing, 0) + q
    return needs


def apply_stock(deductions, settings, order_item, menu_dish, ingredient):
    """process_inventory commands and accepted stock settings in one seq order."""
    has_lines = {i["order_id"] for i in order_item}
    needs = needs_by_order(order_item, menu_dish, ingredient)
    stock = {i["ingredient_id"]: i["stock_quantity"] for i in ingredient}
    events = [("deduct", c) for c in deductions] + [("set", s) for s in settings]
    out = {}
    for kind, c in sorted(events, key=lambda e: e[1]["seq"]):
        if kind == "set":
            stock[c["ingredient_id"]] = c["quantity"]
            continue
        if c["gate"] is not None:
            out[c["seq"]] = (c["gate"], 0, 0)
            continue
        order = c["path_id"]
        if order not in has_lines:
            out[c["seq"]] = (404, 0, 0)
            continue
        need = needs.get(order, {})
        short = [i for i, n in need.items() if n > (stock.get(i) or 0)]
        if short:
            out[c["seq"]] = (409, 0, len(short))
        else:
            for i, n in need.items():
                stock[i] = (stock.get(i) or 0) - n
            out[c["seq"]] = (200, sum(need.values()), 0)
    return out, stock


def replay(commands_by_kind, t):
    """The whole log in one seq order; `t` maps table names to lists of dicts."""
    customers = {g["customer_id"] for g in t["guest"]}
    phones = {fold(g["phone"]) for g in t["guest"] if g["phone"] is not None}
    emails = {fold(g["email"]) for g in t["guest"] if g["email"] is not None}
    next_customer = max(customers, default=0)
    employees = {e["employee_id"] for e in t["employee"]}
    dishes = {d["dish_id"]: d["price"] for d in t["menu_dish"]}
    orders = {o["order_id"] for o in t["guest_order"]}
    next_order = max(orders, default=0)
    next_line = max([i["order_item_id"] for i in t["order_item"]], default=0)
    lines = list(t["order_item"])
    paid = {p["order_id"] for p in t["payment"]}
    next_payment = max([p["payment_id"] for p in t["payment"]], default=0)
    status = {d["table_id"]: d["status"] for d in t["dining_table"]}
    next_booking = max([r["reservation_id"] for r in t["reservation"]], default=0)
    held = {}
    for s in t["shift"]:
        held.setdefault(s["employee_id"], []).append((s["shift_id"], s["start_time"], s["end_time"]))
    next_shift = max([s["shift_id"] for s in t["shift"]], default=0)
    stock = {i["ingredient_id"]: i["stock_quantity"] for i in t["ingredient"]}
    known_ingredients = set(stock)
    recipe = {d["dish_id"]: sorted({x for x in (d["ingredient_ids"] or []) if x in known_ingredients})
              for d in t["menu_dish"]}
    usernames, next_admin = set(), 0

    events = sorted(((c["seq"], kind, c) for kind, cs in commands_by_kind.items() for c in cs),
                    key=lambda e: e[0])
    out = {}
    for seq, kind, c in events:
        if c["gate"] is not None:
            out[seq] = (c["gate"], None)
            continue
        if kind == "create_customer":
            p, e = fold(c["phone"] or None), fold(c["email"] or None)
            if (p is not None and p in phones) or (e is not None and e in emails):
                out[seq] = (409, None)
            else:
                next_customer += 1
                customers.add(next_customer)
                phones.add(p) if p is not None else None
                emails.add(e) if e is not None else None
                out[seq] = (201, next_customer)
        elif kind == "create_order":
            if c["customer_id"] not in customers or c["employee_id"] not in employees or any(
                    i["dish_id"] not in dishes for i in c["items"]):
                out[seq] = (404, None)
            else:
                next_order += 1
                orders.add(next_order)
                for i in c["items"]:
                    next_line += 1
                    lines.append({"order_item_id": next_line, "order_id": next_order, "dish_id": i["dish_id"],
                                  "quantity": i["quantity"]})
                out[seq] = (201, next_order)
        elif kind == "create_payment":
            total = order_totals([x for x in lines if x["order_id"] == c["order_id"]], t["menu_dish"]).get(
                c["order_id"], Decimal(0))
            if c["order_id"] not in orders:
                out[seq] = (404, None)
            elif c["order_id"] in paid:
                out[seq] = (409, None)
            elif total <= 0:
                out[seq] = (400, None)
            elif total > Decimal("99999999.99"):
                out[seq] = (500, None)
            else:
                next_payment += 1
                paid.add(c["order_id"])
                out[seq] = (201, next_payment)
        elif kind == "update_table_status":
            if c["path_id"] in status:
                status[c["path_id"]] = c["new_status"]
                out[seq] = (200, None)
            else:
                out[seq] = (404, None)
        elif kind == "create_reservation":
            if c["customer_id"] not in customers or c["table_id"] not in status:
                out[seq] = (404, None)
            elif status[c["table_id"]] != "Available":
                out[seq] = (409, None)
            else:
                next_booking += 1
                status[c["table_id"]] = "Reserved"
                out[seq] = (201, next_booking)
        elif kind == "create_shift":
            if c["employee_id"] not in employees:
                out[seq] = (404, None)
                continue
            mine = held.setdefault(c["employee_id"], [])
            if any(s < c["end_time"] and c["start_time"] < e for _, s, e in mine):
                out[seq] = (409, None)
            else:
                next_shift += 1
                mine.append((next_shift, c["start_time"], c["end_time"]))
                out[seq] = (201, next_shift)
        elif kind == "update_inventory":
            if stock.get(c["path_id"]) is None:
                out[seq] = (404, None)
            else:
                stock[c["path_id"]] = c["quantity"]
                out[seq] = (200, None)
        elif kind == "process_inventory":
            mine = [x for x in lines if x["order_id"] == c["path_id"]]
            if not mine:
                out[seq] = (404, None)
                continue
            need = {}
            for x in distinct_rows(mine):
                if x["quantity"] is None or x["quantity"] < 1:
                    continue
                for ing in recipe.get(x["dish_id"], []):
                    need[ing] = need.get(ing, 0) + x["quantity"]
            if any(n > (stock.get(i) or 0) for i, n in need.items()):
                out[seq] = (409, None)
            else:
                for i, n in need.items():
                    stock[i] = (stock.get(i) or 0) - n
                out[seq] = (200, None)
        elif kind == "register_admin":
            name = fold(c["username"])
            if name in usernames:
                out[seq] = (409, None)
            else:
                usernames.add(name)
                next_admin += 1
                out[seq] = (201, next_admin)
    return out, stock, status


def shortages(outcomes, orders, stock, lines, dishes):
    """(seq, order_item_id, ingredient_id, needed, available) of every short line, commands taken one at a time."""
    recipes = {d["dish_id"]: sorted(set(d["ingredient_ids"] or [])) for d in dishes}
    stock, found = dict(stock), []
    for seq, order in enumerate(orders, 1):
        left = dict(stock)
        own = sorted((r for r in lines if r["order_id"] == order), key=lambda r: r["order_item_id"])
        for line in own:
            for i in recipes[line["dish_id"]]:
                if line["quantity"] <= left[i]:
                    left[i] -= line["quantity"]
                elif outcomes[seq][0] == 409:
                    found.append((seq, line["order_item_id"], i, line["quantity"], left[i]))
        if outcomes[seq][0] == 200:
            stock = left
    return sorted(found)
