"""Test the CLI, from exported text files to a saved report. All data is synthetic."""

import re
from datetime import date

import pytest
from tallyhouse.cli import main
from tallyhouse.jobs import discover_jobs

EXPORTS = {
    "files/customers.csv": "customer_id,name,email,country,signup_date\nC1,Ada,,DE,\nC1,Ada again,,FR,\n",
    "files/orders.json": """[
        {"order_id": "O1", "customer_id": "C1", "order_date": "01/02/2025", "amount": 100, "currency": "EUR"},
        {"order_id": "O2", "customer_id": "C7", "order_date": "2025-01-02", "amount": 5, "currency": "USD"}
    ]""",
    "files/payments.csv": "order_id,payment_date,payment_method,paid_amount\nO1,03/01/2025,card,60\n",
    "database/customer_profile.csv": "customer_id,segment,risk_score,effective_from\nC1,VIP,95,2024-06-01\n",
    "database/fx_rates_daily.csv": "rate_date,base_currency,quote_currency,fx_rate\n2025-01-02,USD,EUR,0.92\n",
}


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["order_exposure", "source", "--lake=lake"], "stores no table"),
        (["receivables_aging", "source", "--set=day=2025-01-01"], "it has: cut_off"),
        (["receivables_aging", "source", "--set=cut_off=soon"], "cannot read cut_off"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["job", *arguments])
