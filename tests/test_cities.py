"""One spelling per city, in the report and in the stored tables."""

from __future__ import annotations

from marketlens.plans.cities import unify_city_names
from marketlens.sources.tables import Marketplace
from tests.tables import write_tables


def test_spellings_are_unified_and_stay_so(spark, scratch):
    names = ["São Paulo", "sao  paulo", " São Paulo ", "SAO PAULO", "São Paulo", "mogi-mirim", "mogi mirim", "  ", "", None]
    people = [{"customer_id": str(k), "customer_unique_id": str(k), "customer_city": n, "customer_state": "SP"} for k, n in enumerate(names)]
    sellers = [{"seller_id": "s", "seller_city": "MOGI MIRIM"}, {"seller_id": "s", "seller_city": "MOGI MIRIM"}]
    folder = write_tables(spark, customers=people, sellers=sellers)
    first = {tuple(r) for r in unify_city_names(spark, folder, f"{scratch}/one").collect()}
    # Ties go to capitals, which come first by character code.
    assert first == {("São Paulo", 5, 5, 0, 0), ("mogi-mirim", 1, 1, 0, 0), ("MOGI MIRIM", 2, 1, 1, 0)}
    stored = Marketplace(spark, f"{scratch}/one", deduplicated=True)
    got = {r.customer_id: r for r in stored.customers.collect()}
    assert [got[str(k)].customer_city for k in range(10)] == [*["São Paulo"] * 5, "mogi-mirim", "MOGI MIRIM", "  ", "", None]
    assert all(r.customer_state == "SP" for r in got.values())

    for name in ("customers", "sellers", "geolocation"):
        assert spark.read.parquet(f"{scratch}/one/{name}.parquet").columns == Marketplace(spark, folder).raw(name).columns
