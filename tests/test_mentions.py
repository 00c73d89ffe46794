"""Mention rewriting against a plain Python rewrite of every excerpt."""

import regex

from emojitally.operators import facts
from emojitally.plans import jobs
from forum import Forum

MENTION = regex.compile(r"@[\p{L}0-9._]+")


def test_mentions_match_python_rewrite(spark, sf001):
    s = jobs.store(spark, sf001)
    names = {}
    for u in s.users.select("username", "name").collect():
        if u.username is not None and u.name not in (None, ""):
            names[u.username.lower()] = u.name
    want, original = {}, {}
    for p in s.posts.select("id", "excerpt").collect():
        if p.excerpt is None:
            continue
        original[p.id] = p.excerpt
        want[p.id] = MENTION.sub(lambda m: "@" + names[m.group(0)[1:].lower()]
                                 if m.group(0)[1:].lower() in names else m.group(0), p.excerpt)
    got = {r.post_id: r.excerpt for r in jobs.resolve_mentions(spark, sf001).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k][:200], want[k][:200]) for k in bad[:3]]
    assert sum(1 for k in want if want[k] != original[k]) > 0


def test_groups_are_the_second_choice(spark):
    tables = Forum(spark, posts=[{"id": 1, "excerpt": "@ann @Staff @team @both @blank @none"}],
                   users=[{"id": 1, "username": "Ann", "name": "Ann Lee"}, {"id": 2, "username": "both", "name": "A member"},
                          {"id": 3, "username": "team"}],
                   groups=[{"id": 1, "name": "staff", "full_name": "The Staff"}, {"id": 2, "name": "Both", "full_name": "A group"},
                           {"id": 3, "name": "TEAM", "full_name": "Our Team"}, {"id": 4, "name": "blank", "full_name": " "}])
    found = facts.resolve_mentions(tables.posts, tables.users, tables.groups).first()
    assert found.excerpt == "@Ann Lee @The Staff @Our Team @A member @blank @none"
    assert facts.resolve_mentions(tables.posts, tables.users).first().excerpt == "@Ann Lee @Staff @team @A member @blank @none"
