"""Judge web addresses by host rules first and by the words they hold otherwise.

An Aho-Corasick automaton finds all vocabulary terms in one pass over an address. A term counts
only where it stands by itself: no letter or digit on either side. One strict term blocks an
address; soft terms, each harmless alone, block it together with others of their theme: a free
loan calculator is no spam, free bets are. A term may have several forms, as in
``"bet bets betting"``; each of them is a hit of the first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_TERMS = (
    "porn porno porns pornography pornographic pornstar pornstars pornhub", "hentai",
    "milf milfs", "camgirl camgirls", "camsex sexcam sexcams", "escorts", "fetish fetishes",
    "blowjob blowjobs", "handjob handjobs", "gangbang gangbangs", "creampie creampies", "bdsm",
    "bukkake", "cumshot cumshots", "upskirt upskirts", "striptease stripteases",
    "sextape sextapes", "xvideos", "xnxx", "xhamster", "nsfw", "spambot spambots", "viagra", "cialis",
    "levitra", "kamagra", "warez", "keygen keygens", "sportsbook sportsbooks", "camwhore camwhores",
)
"""Words that block an address by themselves. The forms of one word stand together."""

SOFT_TERMS = {
    "adult": (
        "adult adults", "sex sexy", "xxx", "nude nudes nudity", "naked", "erotic erotica", "escort",
        "webcam webcams", "amateur amateurs", "swinger swingers", "hookup hookups", "dating",
        "singles", "lingerie", "stripper strippers", "playboy", "boobs", "busty", "orgy orgies",
    ),
    "gambling": (
        "casino casinos", "poker", "bet bets betting bettor bettors",
        "gamble gambling gambler gamblers", "slot slots", "roulette", "blackjack", "baccarat", "bingo",
        "jackpot jackpots", "lottery lotteries lotto", "wager wagers wagering", "free",
        "bookmaker bookmakers bookie bookies", "spins", "bonus bonuses",
        "win wins winner winners winning",
    ),
    "pharmacy": (
        "pill pills", "pharmacy pharmacies", "drugstore drugstores", "meds", "tramadol", "xanax",
        "valium", "ambien", "phentermine", "oxycontin", "steroid steroids", "weightloss",
        "enlargement", "potency", "cbd", "cheap cheaper cheapest",
    ),
    "loans": ("loan loans", "payday", "forex", "mlm", "guaranteed", "instant"),
    "lures": (
        "freebie freebies", "clickbait", "giveaway giveaways", "prize prizes", "miracle", "popup popups",
        "replica replicas", "rolex", "counterfeit counterfeits",
    ),
    "links": (
        "spam spams spammer spammers spamming spammy", "farm farms", "backlink backlinks", "seo",
    ),
    "ads": ("ad ads advert adverts", "adserver adservers", "tracker trackers tracking"),
    "piracy": (
        "torrent torrents", "crack cracks cracked", "hack hacks hacked", "cheats", "nulled", "pirated",
        "unlocked",
    ),
}
"""Words that are harmless alone, by theme. The forms of one word stand together and count once."""

SOFT_TERMS_TO_BLOCK = 2
"""Distinct soft terms of one theme, whatever their forms, that together block an address."""

_RESULT = (
    "host string, path string, rule string, verdict string, "
    "strict_terms array<string>, soft_terms array<string>"
)
_FIELDS = ["host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Rule:
    """Allow or block a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for NULL or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class _Judge:
    def __init__(
        self, rules: Iterable[Rule], strict: Iterable[str], soft: Mapping[str, Iterable[str]], most: int
    ):
        import ahocorasick

        self.by_host: dict[str, list[Rule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host, []).append(rule)
        self.most = most
        self.themes = [{term.split()[0] for term in terms} for terms in soft.values()]
        self.terms = ahocorasick.Automaton()
        for is_strict, terms in ((False, chain(*soft.values())), (True, strict)):
            for forms in map(str.split, terms):
                for form in forms:
                    self.terms.add_word(form, (is_strict, forms[0], len(form)))
        if len(self.terms):
            self.terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; a host is looked up with each of its parent domains."""
        labels = host.split(".")
        fitting = [
            rule
            for n in range(len(labels))
            for rule in self.by_host.get(".".join(labels[n:]), ())
            if path.startswith(rule.path)
        ]
        return max(fitting, key=lambda rule: len(rule.host + rule.path), default=None)

    def found(self, url: str) -> tuple[list[str], list[str]]:
        """Distinct strict and soft terms that stand by themselves."""
        hits: tuple[set[str], set[str]] = (set(), set())
        text = url.translate(_LOWER)
        for end, (is_strict, term, size) in self.terms.iter(text) if len(self.terms) else ():
            start = end + 1 - size
            if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                hits[not is_strict].add(term)
        return sorted(hits[0]), sorted(hits[1])

    def __call__(self, url: str | None) -> tuple:
        host, path = split_url(url)
        rule = self.rule(host, path)
        strict, soft = self.found(url or "")
        if rule:
            return host, path, rule.host + rule.path, rule.verdict, strict, soft
        blocked = bool(strict) or any(len(theme.intersection(soft)) >= self.most for theme in self.themes)
        return host, path, None, "block" if blocked else "allow", strict, soft


def judge_url(
    url: Column | str,
    rules: Iterable[Rule] = (),
    strict: Iterable[str] = STRICT_TERMS,
    soft: Mapping[str, Iterable[str]] = SOFT_TERMS,
    soft_to_block: int = SOFT_TERMS_TO_BLOCK,
) -> Column:
    """Judge each address: a struct of its host and path, the rule applied (or NULL), the verdict
    (``allow`` or ``block``) and the vocabulary terms found.

    The longest fitting rule decides; without one, the vocabulary does. A NULL address, or one
    without ``://``, has an empty host and path and fits no rule; a NULL one is allowed.
    """
    rules, strict, soft = list(rules), list(strict), {theme: list(terms) for theme, terms in soft.items()}

    @F.arrow_udf(_RESULT)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judged = _Judge(rules, strict, soft, soft_to_block)
        kind = pa.struct(
            [(name, pa.string()) for name in _FIELDS[:4]]
            + [(name, pa.list_(pa.string())) for name in _FIELDS[4:]]
        )
        for urls in batches:
            rows = (dict(zip(_FIELDS, judged(url), strict=True)) for url in urls.to_pylist())
            yield pa.array(rows, kind)

    return judge(url)
