SELECT rate_date, quote_currency, fx_rate, source, rolling_median FROM quarantine_fx_spikes
