import hashlib
import random
import re

from tributary.llm import fill_in_middle


def expected(doc_id, text):
    """One document by string operations."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    hexed = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(hexed[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return len(units), "plain", None, None, text
    left, right = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, left), (left, right), (right, None)))
    if four % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_string_operations_and_give_the_texts_back(make_docs, odd_rows):
    rnd = random.Random(31)
    rows = [*odd_rows, (None, "no id, but text"), (10, "a <P> mark"), (11, "<M>"), (12, "a < P>")]
    rows += [(i, "".join(rnd.choice("abC  .\né漢\U0001f600") for _ in range(rnd.randrange(80)))) for i in range(100, 400)]
    docs = make_docs(rows)
    outputs = fill_in_middle.transformed_documents(docs)
    found = outputs.collect()
    assert sorted(map(repr, ((row.id, *expected(row.id, text or "")) for row, (_, text) in zip(found, rows)))) == sorted(
        repr(tuple(row)) for row in found
    )
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    restored = fill_in_middle.restored_documents(outputs).collect()
    assert sorted((str(row.id), row.text) for row in restored) == sorted((str(i), text or "") for i, text in rows)

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = fill_in_middle.transformation_digests(docs).collect()
    assert sorted(map(repr, map(tuple, digests))) == sorted(
        repr((i, *(made := expected(i, text or ""))[:4], digest(made[4]), digest(text or ""))) for i, text in rows
    )


def test_empty_table(make_docs):
    outputs = fill_in_middle.transformed_documents(make_docs([]))
    assert outputs.collect() == fill_in_middle.restored_documents(outputs).collect() == []
