"""Running card counts per page equal a plain count over the cards before it,
whatever the block size of the three-level sums."""

from __future__ import annotations

import pytest

from pagesift.operators.snapshot import card_ranks, page_offsets


def brute_force(cards):
    pages = {(c, lo, so, p) for c, lo, so, p, _ in cards}
    out = {}
    for c, lo, so, p in pages:
        in_search = sum(1 for c2, lo2, so2, p2, _ in cards if (c2, lo2, so2) == (c, lo, so) and p2 < p)
        in_crawl = sum(1 for c2, lo2, so2, p2, _ in cards if c2 == c and (lo2, so2, p2) < (lo, so, p))
        out[(c, lo, so, p)] = (in_search, in_crawl)
    return out


@pytest.mark.parametrize("block", [1, 2, 3, 1024])
def test_offsets_match_a_plain_count(spark, block):
    cards = []
    # Two crawls; a long search with gaps in its page numbers, short searches,
    # a search of one page, and pages with a single card.
    for crawl in (1, 2):
        for lo, so, pages in ((0, 0, [1, 2, 3, 5, 6, 7, 8, 11]), (0, 1, [1]), (1, 0, [1, 2]), (2, 3, [1, 2, 3, 4])):
            for p in pages:
                for pos in range(1, 1 + (p * crawl) % 4 + 1):
                    cards.append((crawl, lo, so, p, pos))
    df = spark.createDataFrame(cards, "crawl_id bigint, loc_ord int, spec_ord int, page_no int, position int")
    got = {
        (r.crawl_id, r.loc_ord, r.spec_ord, r.page_no): (r.before_in_search, r.before_in_crawl)
        for r in page_offsets(df, block=block).collect()
    }
    assert got == brute_force(cards)


@pytest.mark.parametrize("block", [2, 1024])
def test_card_ranks_count_cards_on_earlier_pages(spark, block):
    cards = [(1, 0, 0, p, pos) for p in (1, 2, 4, 5, 9) for pos in range(1, p % 3 + 2)]
    df = spark.createDataFrame(cards, "crawl_id bigint, loc_ord int, spec_ord int, page_no int, position int")
    want = brute_force(cards)
    got = {(r.page_no, r.position): r.rank for r in card_ranks(df, block=block).collect()}
    assert got == {(p, pos): want[(c, lo, so, p)][0] + pos for c, lo, so, p, pos in cards}
