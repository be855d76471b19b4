"""League tables and rosters from folders of CSV files.  All sheets, clubs and people are made up for the tests."""

from __future__ import annotations

import os

from sailleague.plans import people

ROUND_1 = 'M-sce,Skrót,Klub,F1,F2\n1,ABC,"Klub ""Fala""\nGdynia, sekcja",1,2\n2,XY,Klub Żagiel,2,1\n'
ROUND_2 = "Klub,,Skrót,miejsce," + ",".join(f"F{i}" for i in range(1, 60)) + "\nKlub Żagiel,x,XY,1" + ",1" * 59 + "\nKlub Fala,x,ABC,2" + ",2" * 59 + "\n"


def write(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)


def test_roster_from_files_with_their_own_headers(spark, tmp_dir):
    root, out = f"{tmp_dir}/rosters", f"{tmp_dir}/out"
    write(root, {
        "2030/a.csv": "﻿ Runda,KLUB,Zawodnik\n1,ABC,Ada  Test\n2,ABC, Ada Test \n1,,No Club\n1,XY,nan\n",
        "2030/b.csv": 'Klub,Skrót,imię i nazwisko\nlong name,XY,"Test, Jan"\nlong name,XY,Ewa Nowa\n',
        "lists/ids.csv": "ID,Imie i nazwisko\n7,Ada Test\n8,Ada Test\n9.0,Ewa Nowa\nx,Jan Test\n",
        "lists/clubs.csv": "Skrot,Nazwa\nABC,Klub Fala\n",
        "lists/names.csv": "Zawodnik,Nazwa\nAda Test,x\n",
        "lists/header only.csv": "Nazwa\n",
        "lists/empty.csv": "",
    })
    found = {tuple(r) for r in people.roster_from_folder(spark, root, out).collect()}
    assert found == {("Ada Test", "ABC", 7), ("Ada Test", "ABC", 8), ("Test, Jan", "XY", None), ("Ewa Nowa", "XY", 9)}
    assert [r.name for r in spark.read.parquet(f"{out}/names_without_id").collect()] == ["Test, Jan"]
    assert {r.path: r.missing for r in spark.read.parquet(f"{out}/rejects").collect()} == {
        "lists/clubs.csv": "name, sailor_id", "lists/names.csv": "code, sailor_id",
        "lists/header only.csv": "name, code, sailor_id", "lists/empty.csv": "name, code, sailor_id",
    }
