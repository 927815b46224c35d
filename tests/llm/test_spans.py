"""Personal data and secrets; every number, address and credential here is made up for the tests."""

from __future__ import annotations

import base64
import json
import random
import re

from callrecon.llm import personal, secrets
from callrecon.llm.spans import described


def plain_personal(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] * all(int(x) <= 255 for x in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        number = re.sub("[^0-9]", "", m[0])
        doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))]
        found += [("card", *m.span())] * (12 <= len(number) <= 19 and sum(doubled) % 10 == 0)
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], personal.KINDS.index(s[0])))


def plain_secrets(text):
    named = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(named, text, re.I | re.A) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_fixed_patterns_match_plain_expressions():
    r = random.Random(8)
    parts = ["@", "a@b.c", ".", "_", "+1 555", "23", "255", " ", "-", "(", "256.", "4242424242424242", "é", "TOKEN=", "abcdef", "0" * 22, "AKIA", "Z" * 9, "\n", "ſecret: "]
    for _ in range(20_000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 12)))
        assert [s[:3] for s in personal.base_spans(text)] == plain_personal(text)
        assert [s[:3] for s in secrets.find_secrets(text) if s[3]] == plain_secrets(text)


def test_the_field_finds_other_forms_and_leaves_clean_numbers():
    examples = [f"+1 ({200 + n}) 555-{1000 + n}" for n in range(60)] + [f"10.0.{n}.7" for n in range(60)] + ["2.0.", "3", "4.0."]
    weights = personal.learned_weights(examples)
    found = lambda text: [(kind, text[a:b]) for kind, a, b, _ in personal.find_personal(text, weights)]
    assert found("call (603) 555-8791 now") == [("phone", "(603) 555-8791")]
    for clean in ("Version 2.0.", "on 2021-10-12 12:30", "10.0.0.300", "3.14159265358979", ""):
        assert found(clean) == []


def dotted_card(n):
    start = f"4{n:014d}"
    number = next(start + d for d in "0123456789" if personal.passes_luhn(start + d))
    return ".".join(re.findall("....", number))


def test_other_forms_are_found_however_common_they_are_in_the_learned_texts():
    usual = [f"+1 ({200 + n}) 555-{1000 + n}" for n in range(60)] + [dotted_card(n * 7919).replace(".", "") for n in range(60)]
    others = [f"({300 + n}) 555-{2000 + n}" for n in range(60)] + [dotted_card(n * 6007 + 1) for n in range(60)]
    clean = [f"{n}.{n * 7919}" for n in range(60)] + [str(1_700_000_000 + n) for n in range(60)]
    weights = personal.learned_weights([x for own in zip(usual, others, clean * 2) for x in own])
    for n, text in enumerate(others):
        assert personal.find_personal(text, weights) == [("phone" if n < 60 else "card", 0, len(text), False)]
    assert not any(personal.find_personal(text, weights) for text in clean)


def test_rare_kinds_are_learned_from_among_many_other_numbers(spark):
    rows = [(f"no {n} of {n * 31}",) for n in range(3000)] + [(f"call +1 (603) 555-{1000 + n} now",) for n in range(5)]
    sample = personal.sampled_stretches(spark.createDataFrame(rows, "text string"), most=80)
    assert len(sample) <= 80 and sum(x.startswith("+1 (603)") for x in sample) == 5


def der(tag, *parts):
    content = b"".join(parts)
    size = bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2)
    return bytes([tag]) + size + content


def test_encoded_secrets_are_confirmed_by_their_structure():
    r = random.Random(2)
    number = lambda: der(2, bytes([1, *r.randbytes(60)]))
    private = base64.b64encode(der(0x30, der(2, b"\0"), *[number() for _ in range(8)])).decode()
    public = base64.b64encode(der(0x30, der(0x30, number()), der(3, r.randbytes(90)))).decode()
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'made up'})}.{'x' * 40}"
    added = lambda text: [(kind, text[a:b]) for kind, a, b, base in secrets.find_secrets(text) if not base]
    assert added(f"a {private} b") == [("private_key", private)]
    assert added("a " + "\n".join(re.findall(".{1,64}", private)) + "\n-----")[0][0] == "private_key"
    assert added(f"bearer {token}") == [("signed_token", token)]
    assert added(json.dumps(f"bearer\n{token}")) == [("signed_token", token)]
    assert added(f"{public} {private[:-8]} Mmmmmmmmmmmmmmmmmmmmmmm {part({'no': 'algorithm'})}.a.b") == []


def test_private_keys_are_found_whole_in_every_layout():
    r = random.Random(5)

    def named(x):
        return len(x).to_bytes(4) + x

    for size in (60, 61, 62):
        numbers = [der(2, bytes([1, *r.randbytes(size)])) for _ in range(8)]
        openssh = b"openssh-key-v1\0" + named(b"none") * 2 + named(b"") + (1).to_bytes(4) + named(r.randbytes(51)) + named(r.randbytes(size + 80))
        for data in (der(0x30, der(2, b"\0"), *numbers), openssh):
            key = base64.b64encode(data).decode()
            lines = re.findall(".{1,64}", key)
            pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])
            layouts = {
                f"{key}\nPlease keep it": key,
                "\n".join(lines) + "\nPlease.keep it": "\n".join(lines),
                "key: |\n  " + pem.replace("\n", "\n  ") + "\nnext: 1": "\n  ".join(lines),
                json.dumps({"private_key": pem, "id": 1}): "\\n".join(lines),
                json.dumps({"file": json.dumps({"private_key": pem})}).replace("/", "\\/"): "\\\\n".join(lines).replace("/", "\\/"),
                pem.replace("\n", "\r\n"): "\r\n".join(lines),
                pem.replace("\n", ""): key,
                "Mostlyharmlesswords\n" + key: key,
            }
            for text, found in layouts.items():
                assert [(kind, text[a:b]) for kind, a, b, base in secrets.find_secrets(text) if not base] == [("private_key", found)], text
                assert secrets.redact(text) == text.replace(found, "[secret]")


def test_odd_documents(documents, no_documents):
    found = described(personal.personal_spans(documents), "doc_id", personal.KINDS)
    assert found.count() == documents.count() and {r.spans for r in found.collect()} == {""}
    clean = secrets.redacted(documents)
    assert clean.columns == documents.columns
    assert sorted(map(str, clean.select("doc_id", "text").collect())) == sorted(map(str, documents.select("doc_id", "text").collect()))
    assert personal.personal_spans(no_documents).count() == secrets.redacted(no_documents).count() == 0


def test_redaction_replaces_overlapping_spans_once():
    assert secrets.redact("x token = '" + "0a" * 20 + "' y") == "x [secret]' y"
