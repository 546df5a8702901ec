"""URL filter: rules on hosts and paths, then a weighted vocabulary.

A rule such as ``example.net/en/`` fits its host and every subdomain of it when
the url's path starts with the rule's path; the longest fitting rule decides.
Urls that no rule fits are searched for the words of a vocabulary with an
Aho-Corasick automaton, in one pass over host, path and query string, the last two
with their percent escapes decoded. A hit counts only where it is bounded by
characters other than ASCII letters and digits.

One strict term or ``soft_limit`` different soft terms block the url; inflections of
a word are one term. Host terms are strict in the host, where they name what a site is
about. Elsewhere a page may only mention them: there they count as soft terms if they
are listed as such, or not at all.

A null url, or one without ``://``, has an empty host and path and is allowed.
Repeated urls get equal verdicts; other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(listed: str) -> tuple[str, ...]:
    """The terms of a comma-separated list; the forms of each are separated by spaces and count as one term."""
    return tuple(" ".join(term.split()) for term in listed.split(","))


GAMBLING = terms(
    """
    casino casinos onlinecasino onlinecasinos, poker onlinepoker, bet bets betting bettor bettors freebet freebets, bingo,
    sportsbet sportsbetting sportsbook sportsbooks, bookie bookies bookmaker bookmakers, gamble gambler gamblers gambling igaming,
    jackpot jackpots, roulette, blackjack, baccarat, lotto lottery lotteries, freespins, slotmachine slotmachines,
    scratchcard scratchcards, wager wagers wagering
    """
)
PHARMACY = terms(
    """
    pill pills, viagra sildenafil, cialis tadalafil, levitra vardenafil, kamagra, xanax, valium, ambien, tramadol, vicodin hydrocodone,
    oxycontin oxycodone percocet, adderall, phentermine, modafinil, steroids, onlinepharmacy epharmacy canadianpharmacy
    """
)
ADULT = terms(
    """
    sex sexy sexcam sexcams sexchat sexshop sextoy sextoys, adult, nude nudes, erotic erotica, escort escorts, fetish fetishes, milf milfs,
    hooker hookers, stripper strippers striptease, swingers, webcamgirls camgirl, bdsm, busty, horny, onlyfans
    """
)
SPAM = terms("spam spams spammer spammers spamming, linkfarm linkfarms, payday paydayloan paydayloans, clickbait")
ADVERTISING = terms(
    """
    ads adserver adservers adserv adserving adservice adsrv, adclick adclicks, adtrack adtracker adtracking, adnetwork adnetworks,
    adexchange, advert adverts advertising, banners, popunder popunders, clicktrack clicktracker clicktracking
    """
)

#: Terms that reject a url alone, wherever they stand.
STRICT_TERMS = terms(
    """
    porn porno porns pornos porntube pornhub pornstar pornstars pornographic pornography youporn, xxx, xvideos, xhamster, xnxx, redtube,
    hentai, camgirls, gangbang gangbangs, blowjob blowjobs, handjob handjobs, cumshot cumshots, creampie, deepthroat, x-rated, warez,
    keygen keygens, phishing, malware
    """
)
#: Terms that reject a url alone when they stand in its host.
HOST_TERMS = GAMBLING + PHARMACY + ADULT + SPAM + ADVERTISING
#: Terms that reject a url in company. Words for spam and advertising are not among them: paths and campaign parameters often hold them.
SOFT_TERMS = (
    GAMBLING
    + PHARMACY
    + ADULT
    + terms(
        """
        dating, hookup hookups, naked nudity, boobs tits, slot slots, odds, torrent torrents, crack cracks cracked, serial serials,
        pharmacy pharmacies drugstore, loan loans, payday paydayloan paydayloans, replica replicas, giveaway giveaways
        """
    )
)
_LOWERED = str.maketrans(UPPER, LOWER)


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def query_of(url: Column) -> Column:
    """The part from the first ``?`` after the host up to ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)


def rule_of(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def automaton(strict: Sequence[str], in_host: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    """Finds each form with its term, its length and its weights in the host and elsewhere: 2 strict, 1 soft, 0 none."""
    forms = lambda listed: {form: term for term in listed for form in term.split()}
    alone, sites, company = forms(strict), forms(in_host), forms(soft)
    words = ahocorasick.Automaton()
    for form, term in (company | sites | alone).items():
        elsewhere = 2 if form in alone else int(form in company)
        words.add_word(form, (term, len(form), 2 if form in sites else elsewhere, elsewhere))
    words.make_automaton()
    return words


def hits(words: ahocorasick.Automaton, host: str, rest: str) -> tuple[int, int]:
    """Numbers of different strict and soft terms that stand as whole words in a url's host and in the rest of it."""
    text = host + (unquote(rest) if "%" in rest else rest).translate(_LOWERED)
    found: dict[str, int] = {}
    edge = lambda i: not (0 <= i < len(text) and text[i].isascii() and text[i].isalnum())
    for last, (term, size, here, elsewhere) in words.iter(text):
        if edge(last + 1) and edge(last - size):
            found[term] = max(found.get(term, 0), here if last < len(host) else elsewhere)
    weights = list(found.values())
    return weights.count(2), weights.count(1)


def judge(
    pages: DataFrame,
    rules: Mapping[str, str],
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
    in_host: Sequence[str] = HOST_TERMS,
) -> DataFrame:
    """``pages`` with host, path, rule, strict_hits, soft_hits and verdict.

    ``rules`` maps each rule to ``allow`` or ``block``. Input columns of those
    names are replaced.
    """

    @F.pandas_udf("strict long, soft long")
    def count(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        words = automaton(strict, in_host, soft)
        for hosts, rests in batches:
            yield pd.DataFrame([hits(words, *parts) for parts in zip(hosts, rests)], columns=["strict", "soft"])

    host, path = host_of(pages["url"]), path_of(pages["url"])
    counted = pages.withColumns({"host": host, "path": path, "rule": rule_of(host, path, rules)}).withColumn(
        "hits", count("host", F.concat("path", query_of(F.col("url"))))
    )
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_words = F.when((F.col("hits.strict") > 0) | (F.col("hits.soft") >= soft_limit), "block").otherwise("allow")
    return counted.withColumns(
        {"strict_hits": F.col("hits.strict"), "soft_hits": F.col("hits.soft"), "verdict": F.coalesce(by_rule, by_words)}
    ).drop("hits")
