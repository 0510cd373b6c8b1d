"""Offers of the same item, on offers made up for the test."""

import random
import unicodedata
from collections import defaultdict
from itertools import combinations

from landing import write_tables

from marketlake.plans.matching import same_item_offers, same_items

OFFERS = "product_id long, category_id long, brand_name string, name string, price double, seller_id long"


def pairs(groups):
    return {pair for members in groups.values() for pair in combinations(sorted(members), 2)}


def test_precision_and_recall_on_reworded_offers(spark):
    """Sellers shuffle words, drop accents, brand or measure, add praise, and sell cases under the item's name."""
    rng = random.Random(4)
    kinds = ["Điện thoại thông minh", "Bàn phím cơ", "Tai nghe bluetooth", "Ổ cứng di động"]
    truth, rows = defaultdict(list), []
    for item in range(300):
        kind, brand = rng.randrange(4), rng.choice(["Novaro", "Tivik", "Baono"])
        code, size = f"{rng.choice('ABCX')}{rng.choice('KLM')}-{rng.randrange(400)}", rng.choice(["128GB", "256GB"])
        price = rng.uniform(50, 900)
        for _ in range(rng.randrange(1, 6)):
            words = [kinds[kind], brand, code.replace("-", "") if rng.random() < 0.3 else code, *([size] if rng.random() < 0.9 else [])]
            words += rng.sample(["chính hãng", "giá rẻ", "2024", "màu đen"], rng.randrange(3))
            rng.shuffle(words)
            name = " ".join(words)
            if rng.random() < 0.3:
                name = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).upper()
            i = len(rows)
            part = rng.random() < 0.05
            truth["part", i] if part else truth[kind, brand, code, size].append(i)
            rows.append((i, kind, brand if rng.random() < 0.9 else "OEM", name, price * (0.05 if part else rng.uniform(0.8, 1.2)), i % 9))
    found = defaultdict(list)
    for r in same_items(spark.createDataFrame(rows, OFFERS)).collect():
        found[r.item_id].append(r.product_id)
    got, want = pairs(found), pairs(truth)
    precision, recall = len(got & want) / len(got), len(got & want) / len(want)
    assert precision > 0.95 and recall > 0.85, (precision, recall)


def test_odd_offers(spark, tmp_path):
    rows = [
        (1, 5, "Tivik", "Chuột XT-500", 10.0, 1), (2, 5, None, "xt500 chuot", 12.0, 2),
        (3, 6, "Tivik", "Chuột XT-500", 10.0, 1),  # another category
        (4, 5, "Tivik", None, 10.0, 1), (5, 5, "Tivik", "XT-500", None, 1), (6, 5, "Tivik", " -- ", 1.0, 1), (7, 5, "Tivik", "XT-500", 0.0, 1),
        (8, None, None, "Bàn gỗ nhỏ", 5.0, None), (9, None, None, "Nhỏ, bàn gỗ", 5.0, 3), (10, None, None, "Bàn gỗ lớn", 5.0, 3),
    ]
    got = sorted((r.item_id, r.product_id, r.offers, r.lowest_price) for r in same_items(spark.createDataFrame(rows, OFFERS)).collect())
    assert got == [(1, 1, 2, 10.0), (1, 2, 2, 10.0), (8, 8, 2, 5.0), (8, 9, 2, 5.0)]
    assert same_item_offers(spark, write_tables(spark, tmp_path)).count() == 0
