"""Brute-force model of the till: applies carts one at a time, in plain Python.

Tests compare the Spark jobs with this sequential model on small tables.
"""

from __future__ import annotations


def _strip(phone):
    if phone is None:
        return None
    s = phone.strip()
    return s or None


def run_till(carts, store_ids, inventory, shoppers, members):
    """Apply `carts` in cart_id order.

    carts: list of dicts (cart_id, store_id, phone, enroll, member_name, lines=[(line_no, barcode, qty)])
    inventory: {(store_id, barcode): [stock, price]}; shoppers: {customer_id: phone};
    members: {customer_id: points}.  Returns per-line statuses, per-cart summary and final state.
    """
    stock = {k: v[0] for k, v in inventory.items()}
    price = {k: v[1] for k, v in inventory.items()}
    seen = set()
    phone_to_id = {}
    for cid in sorted(shoppers):
        phone_to_id.setdefault(shoppers[cid], cid)
    members = dict(members)
    next_customer = max(shoppers, default=0) + 1
    new_phone_id, new_is_member = {}, {}
    statuses, summary, resolutions = {}, {}, {}
    created_ids = []
    for cart in sorted(carts, key=lambda c: c["cart_id"]):
        if cart["cart_id"] in seen:
            continue
        seen.add(cart["cart_id"])
        accepted, refused, total = 0, 0, 0
        for line_no, barcode, qty in sorted(cart["lines"], key=lambda x: x[0]):
            key = (cart["store_id"], barcode)
            if cart["store_id"] not in store_ids:
                status = "unknown_store"
            elif key not in stock:
                status = "not_stocked"
            elif qty <= 0:
                status = "bad_quantity"
            elif qty > stock[key]:
                status = "insufficient_stock"
            else:
                status = "accepted"
                stock[key] -= qty
            statuses[(cart["cart_id"], line_no)] = status
            if status == "accepted":
                accepted += 1
                total += qty * price[key]
            else:
                refused += 1
        points = 0
        if accepted:
            phone = _strip(cart["phone"])
            customer, member = None, False
            if phone is None:
                resolutions[cart["cart_id"]] = ("anonymous", None)
            elif phone in phone_to_id:
                customer = phone_to_id[phone]
                member = customer in members
                resolutions[cart["cart_id"]] = ("existing", customer)
            elif phone in new_phone_id:
                customer = new_phone_id[phone]
                member = new_is_member[phone]
                resolutions[cart["cart_id"]] = ("created_earlier", None)
            else:
                customer = next_customer
                next_customer += 1
                new_phone_id[phone] = customer
                new_is_member[phone] = bool(cart["enroll"])
                member = new_is_member[phone]
                if member:
                    members[customer] = 0
                created_ids.append(customer)
                resolutions[cart["cart_id"]] = ("created_member" if member else "created_non_member", None)
            if member:
                points = total // 100
                members[customer] += points
        summary[cart["cart_id"]] = (accepted, refused, total, points)
    return {
        "statuses": statuses,
        "summary": summary,
        "resolutions": resolutions,
        "stock": stock,
        "members": members,
        "new_phones": new_phone_id,
        "new_is_member": new_is_member,
    }
