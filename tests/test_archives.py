"""Zip members read on the executors: exact text, NULL only for unquoted empty fields."""

import os
import zipfile

from talentscan.session import work_dir
from talentscan.sources.archives import read_zipped_csv


def test_named_member_of_every_archive(spark):
    folder = work_dir(spark, "archives-test")
    os.makedirs(folder)
    # Made-up archive contents: text NA, an empty quoted field, a NULL, a comma inside quotes.
    first = 'b,a,extra\n"NA","1",""\n,"2","x"\n'
    second = 'a,b,extra\n"3","has, comma",""\n'
    for i, body in enumerate((first, second)):
        with zipfile.ZipFile(os.path.join(folder, f"part-{i}.zip"), "w") as archive:
            archive.writestr("readme.txt", "not,rows\n1,2\n")
            archive.writestr("rows.csv", body)
    got = sorted((r.a, r.b) for r in read_zipped_csv(spark, folder, "rows.csv", ["a", "b"]).collect())
    assert got == [("1", "NA"), ("2", None), ("3", "has, comma")]


def test_fields_of_a_million_characters(spark):
    folder = work_dir(spark, "archives-long")
    os.makedirs(folder)
    # Made-up text, far longer than Python's reader takes by default.
    with zipfile.ZipFile(os.path.join(folder, "long.zip"), "w") as archive:
        archive.writestr("rows.csv", f'a\n"{"x" * 1_000_000}"\n')
    assert len(read_zipped_csv(spark, folder, "rows.csv", ["a"]).first().a) == 1_000_000
