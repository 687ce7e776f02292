import pytest

from boxline.llm import language, queries

TEXTS = {"en": "the cat and the dog were with the other one", "de": "der hund und die katze sind nicht mit dem anderen",
         "fr": "le chat et le chien sont avec les autres dans la maison"}


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, language string")


def documents(spark):
    return spark.createDataFrame([(t * 3, lang) for lang, t in TEXTS.items()] + [(None, "en"), ("x", None)], "text string, lang string")


def test_evidence_is_fused(spark):
    """Clear texts decide; pages without text follow their markup, and then their host."""
    rows = [(n, f"https://www.{lang}site.example/{n}", f'<html lang="{lang}-XX"><p>{text}</p></html>', "old")
            for lang, text in TEXTS.items() for n in range(20)]
    rows += [(100, "https://www.desite.example/x", "<html><body></body></html>", None), (101, None, "<html lang='fr'></html>", None),
             (102, "https://www.ensite.example/", f"<html lang='de'>{TEXTS['fr'] * 4}", None), (103, None, None, None)]
    found = language.identify(pages(spark, rows), documents(spark))
    assert found.columns == ["page_id", "url", "language", "probability", "text_language", "declared"]
    by_id = {r.page_id: r for r in found.where("page_id >= 100").collect()}
    assert [by_id[n].language for n in (100, 101, 102)] == ["de", "fr", "fr"]
    assert by_id[103].declared is None and 0 < by_id[103].probability < 0.6
    assert all(r.url[12:14] == r.language for r in found.where("page_id < 100").collect())
    assert language.identify(pages(spark, rows).limit(0), documents(spark)).collect() == []


def test_copies_of_a_text_are_learned_once(spark):
    """Twenty copies of each text leave room for the others among the first six."""
    texts = [f"word{n} " * 3 for n in range(6)]
    docs = spark.createDataFrame([(t, lang) for t in texts for lang in ("en", "EN") * 10], "text string, lang string")
    names, copied = language.fit_triples(docs, most_per_language=6)
    assert names == ["en"] and (copied == language.fit_triples(docs.where("lang = 'en'").distinct())[1]).all()


def test_scripts_and_markup_are_no_text(spark):
    hidden = f"<html><!-- {TEXTS['en']} --><script>{TEXTS['en']}</script><style>{TEXTS['en']}</style><p title='the the'>{TEXTS['de']}</p>"
    found = language.identify(pages(spark, [(1, None, hidden, None)]), documents(spark)).first()
    assert found.text_language == "de"


def test_pages_agree_with_their_declared_language(spark, sf001):
    rows = queries.page_languages(spark, sf001).collect()
    known = [r for r in rows if r.declared]
    assert len(rows) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert sum(r.language == r.declared for r in known) >= 0.9 * len(known)


def test_repeated_rows_stay_and_no_documents_raise(spark):
    rows = pages(spark, [(1, "https://a.example/", f"<p>{TEXTS['de']}</p>", None)] * 3)
    assert [r.language for r in language.identify(rows, documents(spark)).collect()] == ["de"] * 3
    with pytest.raises(ValueError, match="no documents"):
        language.identify(rows, documents(spark).limit(0))
