"""Figures of filters in every order against applying them one after another, on rows made up here."""

import random
import re
from itertools import permutations

from ledgerlake.llm import filter_audit


def made_up_documents():
    random.seed(11)
    rows = [(None, None, None), (None, "en", ""), (7, None, "#"), (7, "en", "#")]
    for number in range(150):
        words = [random.choice(["Kite", "PLUM", "sand", "ß", "oak"]) + str(random.randrange(random.choice([5, 900]))) for _ in range(random.choice([0, 3, 99, 100, 140]))]
        rows.append((number, random.choice(["en", "de"]), " \t".join(words) + random.choice(["", "", " | "])))
    return rows + [(200 + k, "en", rows[20 + k % 9][2]) for k in range(40)]


def expected_failures(rows):
    for number, part, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = [other for other, _, copy in rows if (copy or "") == text and None not in (other, number) and other < number]
        yield part or "", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), bool(same),
        ), number is not None and number % 3 == 0


def test_every_order_matches_applying_the_filters(spark):
    rows = made_up_documents()
    failures = filter_audit.failures(spark.createDataFrame(rows, "id long, part string, text string"))
    marked = failures.selectExpr("*", "coalesce(id % 3 = 0, false) as third")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.interactions(marked, labels=["third"]).collect()}
    facts = list(expected_failures(rows))
    parts = {part for part, _, _ in facts}
    assert len(got) == len(parts) * 120 * 5
    for part in parts:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(fails, third) for own, fails, third in facts if own == part]
            everything = left
            for step, letter in enumerate(order, 1):
                k = "ABCDE".index(letter)
                removed = [row for row in left if row[0][k]]
                left = [row for row in left if not row[0][k]]
                row = got[part, "".join(order), step]
                shapley[letter] += len(removed)
                assert (row.kept, row.removed) == (len(left), len(removed))
                assert row.redundant == sum(fails[k] for fails, _ in everything) - len(removed)
                assert row.unique_fails == sum(fails[k] and sum(fails) == 1 for fails, _ in everything)
                assert row.third_lost == sum(third for _, third in removed)
        assert all(row.shapley == shapley[order[step - 1]] for (own, order, step), row in got.items() if own == part)


def test_merge_gallops_over_runs():
    random.seed(3)
    lists = [sorted(random.sample(range(3000), n)) for n in (0, 1, 40, 2500)] + [list(range(5000, 5600))]
    sizes = [0] * 32
    for number in set().union(*lists):
        sizes[sum(1 << k for k, ids in enumerate(lists) if number in ids)] += 1
    assert filter_audit.merged_sizes(lists) == sizes


def test_no_documents(spark):
    none = filter_audit.failures(spark.createDataFrame([], "id long, part string, text string"))
    assert filter_audit.interactions(none).count() == 0
