"""Text of odd pages, and the reputation of hosts. All pages are made up."""

from __future__ import annotations

import time

import pytest

from fleetfold.llm.page_text import main_text
from fleetfold.llm.page_urls import host_reputation, judge_pages
from fleetfold.llm.secrets import secret_spans

STORY = "<p>It was a long, cold night, and nobody spoke.</p>"
TOLD = "It was a long, cold night, and nobody spoke."


@pytest.mark.parametrize("part, text", [
    ('<h2 id="related-work">Earlier work</h2>', "Earlier work"),
    ('<p class="social-history">Social history, told.</p>', "Social history, told."),
    ('<p data-id="share">A share, of all.</p>', "A share, of all."),
    ('<p title="the hidden gem">A gem, found.</p>', "A gem, found."),
    ("<p title=it's>It is, after all.</p>", "It is, after all."),
    ('<p class="ad">Buy this!</p>', ""), ("<p hidden>Not seen.</p>", ""), ("<p style='display: none'>Not seen.</p>", ""),
    ('<form action="/q"><label>Your name, please</label><p>Send it</p></form>', ""),
    ('<div class="reader-comments"><p>First, again!</p></div>', ""), ('<div aria-hidden="true">x</div>', ""),
])
def test_parts_of_an_article(part, text):
    assert main_text(f"<body><div>{STORY}{part}{STORY}</div></body>").split() == f"{TOLD} {text} {TOLD}".split()


def test_a_form_around_the_page_and_an_open_anchor():
    menu = "<ul>" + '<li><a href="/x">Some other page, with a name</a></li>' * 9 + "</ul>"
    assert main_text(f"<form><input>{STORY * 3}</form>") == " ".join([TOLD] * 3)
    assert main_text("<form><label>Name</label><input></form>") == ""
    assert main_text(f'<div><a name="top">{STORY * 3}</div><div>{menu}</div>') == " ".join([TOLD] * 3)


@pytest.mark.parametrize("page", ["<div>" * 20_000 + STORY, "<b>" * 3000 + STORY + "</b>" * 3000, "<p>x, y" * 50_000])
def test_deep_and_long_pages(page):
    began = time.process_time()
    assert main_text(page) and time.process_time() - began < 20


def reputation(hosts: dict[str, list[int | None]]) -> dict[str, float]:
    """Lower bounds by host, in plain Python."""
    def levels(host: str) -> tuple[str, str]:
        labels = host.split(".")
        return ".".join(labels[-2:]), labels[-1]

    counts = {h: (sum(b is not None for b in bad), sum(b or 0 for b in bad)) for h, bad in hosts.items()}
    total = [sum(c[k] for c in counts.values()) for k in (0, 1)]
    prior = dict.fromkeys(hosts, (total[1] + 1) / (total[0] + 2))

    def group(name):
        found: dict = {}
        for h, (n, k) in counts.items():
            old = found.get(name(h), (0, 0, prior[h]))
            found[name(h)] = (old[0] + n, old[1] + k, prior[h])
        return found

    def strength(groups):
        top = sum((k - n * m) ** 2 - n * m * (1 - m) for n, k, m in groups.values())
        low = sum(n * (n - 1) * m * (1 - m) for n, k, m in groups.values())
        return 1 / min(max(top / low if low else 0, 1e-3), 0.5) - 1

    for outer, inner in ((lambda h: levels(h)[1], lambda h: levels(h)[0]), (lambda h: levels(h)[0], lambda h: h)):
        around, own, s = group(outer), group(inner), strength(group(outer))
        prior = {h: (around[outer(h)][1] - own[inner(h)][1] + s * prior[h]) / (around[outer(h)][0] - own[inner(h)][0] + s)
                 for h in hosts}
    s = strength(group(lambda h: h))
    mean = {h: (k + s * prior[h]) / (n + s) for h, (n, k) in counts.items()}
    return {h: max(0, m - 1.645 * (m * (1 - m) / (counts[h][0] + s + 1)) ** 0.5) for h, m in mean.items()}


def test_two_bad_pages_do_not_block_a_new_host_and_fifty_do(spark):
    hosts = {f"h{k}.site{k % 7}.org": [int(j % 17 == 0) for j in range(k % 9 + 12)] for k in range(60)}
    hosts |= {"new.fresh.dev": [1, 1], "spam.farm.io": [1] * 50, "none.site1.org": [None], "other.land": [0] * 5}
    pages = spark.createDataFrame([(h, b) for h, bad in hosts.items() for b in bad], "host string, bad int")
    found = {r.host: r.bad_at_least for r in host_reputation(pages).collect()}
    assert found == pytest.approx(reputation(hosts))
    assert found["new.fresh.dev"] < 0.5 < found["spam.farm.io"]


def test_urls_of_unknown_hosts(spark):
    pages = spark.createDataFrame([(1, "http://a.com.sg/1"), (2, None)], "page_id int, url string")
    outcomes = spark.createDataFrame([], "doc_id bigint, bad int")
    assert {r.verdict for r in judge_pages(pages, outcomes, suffixes=["com.sg"]).collect()} == {"allow"}


def test_long_numbers_are_searched_quickly(spark):
    docs = spark.createDataFrame([(1, "7" * 1_000_000, "a")], "doc_id int, text string, source string")
    began = time.time()
    assert secret_spans(docs).first().n_hex == 1 and time.time() - began < 60
