"""Allow and block decisions for page addresses: host and path rules, then a weighted vocabulary.

A URL that no rule fits is judged by its words. All terms are found in one pass with an
Aho-Corasick automaton, and count only between boundaries, so ``sex`` does not hit ``essex``.
One strict term, or several distinct soft ones, block the page. Everyday words such as ``free``
and ``download`` never do so among themselves: one of the soft terms must be a telling one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.storage import read_table
from quotestream.llm.words import scan_texts

STRICT_TERMS = tuple("""
    porn porno porns pornhub pornstar pornstars pornography xxx xxxvideos hentai camgirl camgirls camsex sexcam
    sexcams livesex sexchat sextube sexshop sexvideo sexvideos freesex freeporn gayporn milf milfs blowjob
    blowjobs handjob cumshot cumshots creampie gangbang bukkake bdsm deepthroat upskirt voyeurweb nsfw xrated
    x-rated escorts callgirl callgirls call-girls shemale shemales onlyfans-leaks nudes striptease onlinecasino
    online-casino casinobonus casino-bonus freespins free-spins sportsbook sportsbetting sports-betting
    betting-tips slotmachines slot-machines pokies videopoker onlinepoker online-poker judi togel sbobet slotgacor
    slot-gacor viagra-online buy-viagra buyviagra cheap-viagra buy-cialis buycialis cheap-cialis buy-levitra
    buy-xanax buy-tramadol buy-valium buy-ambien canadian-pharmacy onlinepharmacy online-pharmacy no-prescription
    without-prescription cheap-pills diet-pills warez keygen keygens serialz crackz nulled piratebay thepiratebay
    torrentz free-torrents cracked-software full-crack free-movies-online camrip linkfarm link-farm buy-backlinks
    cheap-backlinks buy-followers get-rich-quick make-money-fast payday-loans replica-watches free-iphone
    essay-writing-service
""".split())
"""Terms of adult, gambling, pharmacy, piracy and spam pages that block a page on their own."""

TELLING_TERMS = tuple("""
    anal babes boobs busty erotic erotica escort explicit fetish fuck hookup horny kinky naked naughty nude nudity
    orgasm orgy penis pussy sex sexy slut sluts stripper swingers tits vagina voyeur baccarat bet bets betting
    blackjack bookmaker bookmakers casino casinos craps gamble gambling jackpot jackpots poker roulette slots wager
    ambien cialis levitra phentermine tramadol valium viagra xanax crack cracked cracks pirated backlinks payday
""".split())
"""Soft terms that harmless pages seldom use; one alone does not block."""

EVERYDAY_TERMS = tuple("""
    adult adults amateur bikini cam cams dating girls hardcore hot lesbian lingerie lust mature sexual singles strip
    teen teens webcam bingo bonus deposit lottery lotto odds slot win winner winning drugs meds pharmacy pill pills
    prescription steroids download downloads free hack hacks leaked pirate replica serial serials torrent torrents
    unlocked cash cheap clickbait discount farm followers loan loans rich spam spammer traffic
""".split())
"""Soft terms that harmless pages use as well; they count only beside a telling one."""

SOFT_HITS = 2


class Rule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


HOST_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


@cache
def _automaton(strict: tuple[str, ...], telling: tuple[str, ...], everyday: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, terms in (("everyday", everyday), ("telling", telling), ("strict", strict)):
        for term in terms:
            automaton.add_word(term.lower(), (term.lower(), kind))
    automaton.make_automaton()
    return automaton


def term_weight(
    url: str, strict: tuple[str, ...] = STRICT_TERMS, telling: tuple[str, ...] = TELLING_TERMS,
    everyday: tuple[str, ...] = EVERYDAY_TERMS, soft_hits: int = SOFT_HITS,
) -> int:
    """Summed weight of the distinct terms of ``url``.

    A strict term weighs as much as ``soft_hits`` soft ones. Without a strict or telling term,
    everyday ones weigh nothing.
    """
    url, found = url.lower(), {}
    for last, (term, kind) in _automaton(strict, telling, everyday).iter(url):
        first = last - len(term) + 1
        if not url[first - 1 : first].isalnum() and not url[last + 1 : last + 2].isalnum():
            found[term] = kind
    if set(found.values()) <= {"everyday"}:
        return 0
    return sum(soft_hits if kind == "strict" else 1 for kind in found.values())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an absolute URL; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = HOST_RULES, strict: Sequence[str] = STRICT_TERMS,
    telling: Sequence[str] = TELLING_TERMS, everyday: Sequence[str] = EVERYDAY_TERMS, soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, weight`` of every row of ``pages``.

    ``rule`` names the longest fitting rule (host and path), or is null; then ``verdict`` is
    ``block`` when the vocabulary's ``weight`` reaches ``soft_hits``. A null URL is allowed. Every
    row is judged by itself, so repeated rows get equal verdicts.
    """
    terms = tuple(strict), tuple(telling), tuple(everyday)

    def weigh(urls: pa.Array) -> list[pa.Array]:
        return [pa.array([term_weight(url or "", *terms, soft_hits) for url in urls.to_pylist()], pa.int32())]

    judged = scan_texts(pages.select("page_id", F.col("url").alias("text")), weigh, "weight int", ["page_id", "text"])
    host, path = host_and_path(F.col("document.text"))
    judged = judged.select("document.page_id", host.alias("host"), path.alias("path"), "weight")
    fitting = F.array(*[
        F.when(
            ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path),
            F.struct(F.lit(len(rule.host + rule.path)).alias("length"), F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in rules])
    judged = judged.withColumn("fitting", F.array_max(fitting))
    by_words = F.when(F.col("weight") >= soft_hits, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", by_words).alias("verdict"), "weight")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page allows or blocks it, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"))
