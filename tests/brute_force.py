"""Brute-force, single-machine reference implementations of the library's Spark computations."""

import re
from html.parser import HTMLParser

import numpy as np

LABELS = ["Status", "Original Language", "Budget", "Revenue"]


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (left != right),
                )
            )
    return costs[-1]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_stationary_distribution(nodes, weights, damping=0.85):
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        transitions[index[source], index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(index)) - damping * transitions.T, np.ones(len(index))
    )
    return dict(zip(index, scores / scores.sum()))


class Element:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def find_all(self, tag):
        for child in self.children:
            if isinstance(child, Element):
                yield from [child] * (child.tag == tag)
                yield from child.find_all(tag)

    def find(self, tag, class_name=None):
        for element in self.find_all(tag):
            classes = (element.attributes.get("class") or "").split()
            if class_name in (None, *classes, " ".join(classes)):
                return element
        return None

    def text(self, clean=str.strip):
        return "".join(
            clean(c) if isinstance(c, str) else c.text(clean) for c in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("", [])
        self.path = [self.root]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(Element(tag, attrs))
        if tag not in ("img", "br", "meta", "link"):
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def extract_movie_ids(html):
    anchors = TreeBuilder(html).root.find_all("a")
    matches = [
        re.search("/movie/([0-9]+)", a.attributes.get("href") or "") for a in anchors
    ]
    return sorted({int(match[1]) for match in matches if match and len(match[1]) <= 18})


def detail_fields(html):
    find = TreeBuilder(html).root.find
    release = find("span", "release")
    genres = find("span", "genres")
    profile = find("li", "profile")
    values = [
        _text(find("h2")),
        release and release.text().strip("()"),
        _format_list_literal(
            [a.text() for a in genres.find_all("a")] if genres else ["N/A"]
        ),
        _text(find("span", "runtime")),
        _attribute(find("div", "user_score_chart"), "data-percent"),
        _text(profile and profile.find("a")),
        _attribute(find("img", "poster"), "src"),
        _text(find("div", "overview")),
    ]
    return ["N/A" if value is None else value for value in values]


def facts(html, belongs=str.__contains__, absent="N/A"):
    section = TreeBuilder(html).root.find("section", "facts left_column")
    texts = [paragraph.text() for paragraph in section.find_all("p")] if section else []
    text_by_label = {
        next((n for n in LABELS if belongs(text, n)), None): text for text in texts
    }
    return [
        text_by_label[n].split(n)[1].strip() if n in text_by_label else absent
        for n in LABELS
    ]


def extract_raw_fields(html):
    find = TreeBuilder(html).root.find
    title = find("div", "title")
    year = find("span", "release_date")
    genres = find("span", "genres")
    runtime = find("span", "runtime")
    profile = find("li", "profile")
    values = [
        _text(title and title.find("a"), str),
        year and year.text(str).strip("()"),
        genres and _format_list_literal([a.text(str) for a in genres.find_all("a")]),
        _text(profile and profile.find("a"), str),
        runtime and runtime.text(str).strip(),
        _attribute(find("div", "user_score_chart"), "data-percent"),
        *facts(html, str.startswith, None),
    ]
    return [" -" if value is None else value for value in values]


def sort_fetches(fetches):
    return sorted(fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))


def get_successful_fetches(fetches):
    return [fetch for fetch in sort_fetches(fetches) if fetch["status_code"] == 200]


def get_listed_movies(listing_pages):
    """Return (crawl date, page, movie id, position) tuples."""
    latest = {
        (f["crawl_date"], f["page"]): f["html"]
        for f in get_successful_fetches(listing_pages)
    }
    return [
        (*page_key, movie_id, pos)
        for page_key, html in latest.items()
        for pos, movie_id in enumerate(extract_movie_ids(html), 1)
    ]


def get_fetched_movies(listing_pages, detail_pages):
    """Return (detail fetch, page, position) tuples in crawl order."""
    latest = {
        (f["crawl_date"], f["movie_id"]): f
        for f in get_successful_fetches(detail_pages)
    }
    listed = sorted(get_listed_movies(listing_pages))
    return [
        (latest[d, movie], page, pos)
        for d, page, movie, pos in listed
        if (d, movie) in latest
    ]


def crawl_records(listing_pages, detail_pages):
    for fetch, page, pos in get_fetched_movies(listing_pages, detail_pages):
        fields = detail_fields(fetch["html"])
        timestamp = fetch["fetched_at"].replace(microsecond=0)
        texts = (*fields[:6], *facts(fetch["html"]), *fields[6:])
        yield fetch["movie_id"], *texts, page, pos, timestamp, fetch["crawl_date"]


def match_links_to_fetches(listing_pages, detail_pages):
    details = get_successful_fetches(detail_pages)
    for listing in get_successful_fetches(listing_pages):
        for movie_id in extract_movie_ids(listing["html"]):
            delays = [
                (
                    fetch["fetch_id"],
                    (fetch["fetched_at"] - listing["fetched_at"]).total_seconds(),
                )
                for fetch in details
                if fetch["movie_id"] == movie_id
            ]
            first_match = next(
                (pair for pair in delays if 0 <= pair[1] <= 600), (None, None)
            )
            yield listing["fetch_id"], movie_id, *first_match


def _text(element, clean=str.strip):
    return element and element.text(clean)


def _attribute(element, name):
    return element and element.attributes.get(name)


def _format_list_literal(labels):
    return "[" + ", ".join(f"'{label}'" for label in labels) + "]"
