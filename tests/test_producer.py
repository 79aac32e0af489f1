"""Producer behaviours: CSV reading, enrichment, file order and batching."""

import json
import os
import re

import pytest
from ledgerwatch.sources.csv import read_transactions_csv

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
ORDINARY = "10,TRANSFER,1234.5678,C123456789,5000.00,3765.43,C987654321,0.00,1234.57,0,0"
FRAUD = "743,CASH_OUT,250000.00,C111111111,250000.00,0.00,C999999999,0.00,250000.00,1,1"


@pytest.fixture()
def csv_path(tmp_dir):
    path = os.path.join(tmp_dir, "paysim.csv")
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, ORDINARY, FRAUD, "0,PAYMENT,2.675,C1,1.005,0.125,M1,0,0,0,0"]) + "\n")
    return path


def test_reads_headed_csv(spark, csv_path):
    df = read_transactions_csv(spark, csv_path)
    assert df.count() == 3
    assert df.first().nameOrig == "C123456789"


def test_missing_csv_raises(spark, tmp_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_transactions_csv(spark, os.path.join(tmp_dir, "absent.csv")).count()
