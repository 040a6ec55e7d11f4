"""Plain-Python versions of the income reports and audits, one line, order and product at a time."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from tests.brute import table

AS_OF = dt.datetime(2026, 10, 31)
OFFSETS = {"orphan_detail": 0, "missing_product": 500000, "no_project": 1000000, "no_marketing": 2000000, "incomplete_assignment": 3000000}


def same_store(a, b):
    return a is None or b is None or a == b


def percent(part, whole):
    return part / whole * 100 if whole > 0 else 0.0


def priority(latest):
    if latest is None or latest < AS_OF - dt.timedelta(days=90):
        return "low"
    return "high" if latest >= AS_OF - dt.timedelta(days=30) else "medium"


def first(*values):
    return next((v for v in values if v is not None), None)


class Shop:
    """The tables of a folder with the matching rules between lines, orders and products."""

    def __init__(self, root):
        for name in ("shop_order", "order_detail", "shop_product", "product_section", "product_account", "shop_section",
                     "shop_project", "shop_store", "mkt_account", "period_target"):
            setattr(self, name, table(root, name))
        self.orders, self.by_id, self.by_sku, self.sections, self.accounts = (defaultdict(list) for _ in range(5))
        for o in self.shop_order:
            self.orders[o["order_id"]].append(o)
        for p in self.shop_product:
            self.by_id[p["product_id"]].append(p)
            self.by_sku[p["product_sku"]].append(p)
        for r in self.product_section:
            self.sections[r["product_id"]].append(r)
        for r in self.product_account:
            self.accounts[r["product_id"]].append(r)

    def orders_of(self, line, match_store=True):
        if line["order_linked_id"] is None:
            return []
        return [o for o in self.orders[line["order_linked_id"]] if not match_store or same_store(line["store_id"], o["store_id"])]

    def products_of(self, line):
        if line["product_id"] is not None:
            found = self.by_id[line["product_id"]]
        else:
            found = self.by_sku[line["product_sku"]] if line["product_sku"] is not None else []
        return [p for p in found if same_store(line["store_id"], p["store_id"])]

    def owners_of(self, product, kind):
        if kind == "account":
            return [r["account_id"] for r in self.accounts[product["id"]]]
        return [r[f"{kind}_id"] for r in self.sections[product["id"]] if r[f"{kind}_id"] is not None]

    def income(self, kind, match_store=True):
        """Per (owner, month): income (None if no line has a total), orders and products of paid lines."""
        found = defaultdict(lambda: [None, set(), set()])
        for line in self.order_detail:
            for order in self.orders_of(line, match_store):
                if order["payment_status"] == "paid" and order["order_created_at"] is not None:
                    for product in self.products_of(line):
                        for owner in self.owners_of(product, kind):
                            cell = found[owner, order["order_created_at"].strftime("%Y%m")]
                            if line["total"] is not None:
                                cell[0] = (cell[0] or 0.0) + line["total"]
                            cell[1].add(order["order_id"])
                            cell[2].add(product["id"])
        return found


def income_report(shop, kind):
    """Rows of the project or marketing income report as dictionaries."""
    income = shop.income(kind)
    targets = {(t["target_id"], t["period"]): t for t in shop.period_target if t["target_type"] == kind}
    stores = {s["id"]: s["store_code"] for s in shop.shop_store}
    rows = []
    for owner in shop.shop_project if kind == "project" else shop.mkt_account:
        if kind == "project":
            names = [s["section_name_ar"] for s in shop.shop_section if s["project_id"] == owner["id"] and s["section_name_ar"] is not None]
            labels = {"project_id": owner["id"], "project_code": owner["project_code"], "project_name_ar": owner["project_name_ar"],
                      "project_name_en": owner["project_name_en"], "section_name_ar": min(names, default=None),
                      "store_code": stores.get(owner["store_id"])}
        else:
            labels = {"account_id": owner["id"], "account_code": owner["account_code"], "account_name_ar": owner["name_ar"],
                      "account_name_en": owner["name_en"], "channel_name_ar": owner["channel_name_ar"], "channel_type": owner["channel_type"]}
        for key in sorted(k for k in income.keys() | targets.keys() if k[0] == owner["id"]):
            total, orders, products = income.get(key, (None, (), ()))
            if total is None and key not in targets:
                continue
            total = total or 0.0
            target, cost = ((targets[key][c] or 0.0) if key in targets else 0.0 for c in ("target", "cost"))
            rows.append(labels | {
                "period": key[1] if key in income else None, "report_period": key[1], "period_year": key[1][:4], "period_month": key[1][4:],
                "total_income": total, "order_count": len(orders), "product_count": len(products), "target_amount": target,
                "cost_amount": cost, "achievement_percent": percent(total, target), "profit": total - cost, "roi": percent(total - cost, cost)})
    return rows


def achievement(shop):
    rows = []
    income = {kind: shop.income(kind, match_store=False) for kind in ("section", "project", "account")}
    for t in shop.period_target:
        year = t["period"][:4] if t["period"].endswith("00") else t["period"]
        actual = sum(cell[0] or 0.0 for (owner, month), cell in income[t["target_type"]].items()
                     if len(t["period"]) == 6 and owner == t["target_id"] and month.startswith(year))
        cost = t["cost"] or 0.0
        rows.append((t["id"], t["period"], t["target_type"], t["target_id"], t["target"], t["cost"], actual, percent(actual, t["target"]),
                     actual - t["target"], actual - cost, percent(actual - cost, cost)))
    return rows


def line_report(shop):
    sections, projects = ({r["id"]: r for r in rows} for rows in (shop.shop_section, shop.shop_project))
    accounts = {r["id"]: r["name_ar"] for r in shop.mkt_account}
    rows = []
    for line in shop.order_detail:
        for order in shop.orders_of(line) or [defaultdict(lambda: None)]:
            for product in shop.products_of(line) or [defaultdict(lambda: None)]:
                for relation in shop.sections[product["id"]] or [{"section_id": None}]:
                    section = sections.get(relation["section_id"], {})
                    project = projects.get(section.get("project_id"), {})
                    for account in shop.accounts[product["id"]] or [{"account_id": None}]:
                        rows.append((
                            line["id"], first(order["order_code"], "N/A"), order["order_created_at"], first(order["customer_name"], "Unknown"),
                            first(product["product_name"], line["product_name"], "No Product"), first(line["product_id"], line["product_sku"]),
                            line["product_sku"], first(line["total"], 0.0), first(order["order_total"], 0.0),
                            first(order["payment_status"], "Unknown"), first(order["store_name"], "Unknown"),
                            first(project.get("project_name_ar"), "No Project"), first(section.get("section_name_ar"), "No Section"),
                            line["order_detail_uuid"], first(accounts.get(account["account_id"]), "No Account")))
    return rows


def exact(value):
    return Decimal(repr(value or 0.0))


def audits(shop):
    """Rows of the five audits by issue type, each with its exact all-status value under ``rank``."""
    orphans, missing = defaultdict(list), defaultdict(list)
    sold = {p["id"]: [] for p in shop.shop_product}
    for line in shop.order_detail:
        orders, products = shop.orders_of(line), shop.products_of(line)
        group = (first(line["product_id"], line["product_sku"], "N/A"), line["product_name"], line["store_id"])
        if line["order_linked_id"] is not None and not orders:
            orphans[line["order_linked_id"], *group].append(line)
        met = [(line, order) for order in orders or [None]]
        if not products:
            missing[group] += met
        for product in products:
            sold[product["id"]] += met

    def measured(pairs):
        orders = [order for _, order in pairs if order]
        paid = [(line, order) for line, order in pairs if order and order["payment_status"] == "paid"]
        return {"last_seen_order": max((o["order_code"] for o in orders if o["order_code"] is not None), default="N/A"),
                "total_order_value": float(sum(line["total"] or 0.0 for line, _ in paid)), "order_count": len({o["order_id"] for _, o in paid}),
                "priority": priority(max((o["order_created_at"] for o in orders if o["order_created_at"]), default=None)),
                "rank": sum(exact(line["total"]) for line, _ in pairs)}

    found = defaultdict(list)
    for (order_id, sku, name, store), lines in orphans.items():
        found["orphan_detail"].append({
            "product_sku": sku, "product_name": name, "store_id": store, "last_seen_order": order_id, "product_id_int": None,
            "total_order_value": float(sum(line["total"] or 0.0 for line in lines)), "order_count": len(lines),
            "priority": priority(max((x["created_at"] for x in lines if x["created_at"]), default=None)),
            "rank": sum(exact(line["total"]) for line in lines)})
    for (sku, name, store), pairs in missing.items():
        found["missing_product"].append({"product_sku": sku, "product_name": name, "store_id": store, "product_id_int": None} | measured(pairs))
    for p in shop.shop_product:
        project, marketing = bool(shop.sections[p["id"]]), bool(shop.accounts[p["id"]])
        row = {"product_id_int": p["id"], "product_sku": first(p["product_id"], p["product_sku"], "N/A"), "product_name": p["product_name"],
               "store_id": p["store_id"], "has_project": project, "has_marketing": marketing} | measured(sold[p["id"]])
        for issue, holds in (("no_project", not project), ("no_marketing", not marketing), ("incomplete_assignment", project != marketing)):
            if holds:
                found[issue].append(row)
    return found


def ranked_audit(found):
    """All audit rows with their ids."""
    rows = []
    for issue, offset in OFFSETS.items():
        def place(row):
            tie = (row["last_seen_order"] if issue == "orphan_detail" else None, row["product_sku"], row["product_name"], row["store_id"])
            return (-row["rank"], row["product_id_int"] or 0, *((value is None, value or "") for value in tie))
        rows += [row | {"id": offset + k, "issue_type": issue} for k, row in enumerate(sorted(found[issue], key=place), 1)]
    return rows
