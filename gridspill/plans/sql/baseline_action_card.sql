-- uses: baseline_forecast_48h forecast_charge_runs
WITH peaks AS (
    SELECT region, first(timestamp ORDER BY baseline_mwh DESC, timestamp) AS peak_timestamp
    FROM baseline_forecast_48h
    GROUP BY region
), windows AS (
    SELECT *, timezone('America/Los_Angeles', timezone('UTC', window_start)) AS opens,
           timezone('America/Los_Angeles', timezone('UTC', window_end)) AS closes
    FROM forecast_charge_runs JOIN peaks USING (region)
    WHERE peak_timestamp >= window_start AND peak_timestamp < window_end
)
SELECT region, peak_timestamp, peak_mwh, window_start, window_end, free_mwh,
       free_mwh / 0.03 AS homes_powered, free_mwh / 0.06 AS evs_charged, free_mwh * 0.4 AS co2_avoided_tons,
       format('Charge from {} to {} PDT on about {:,.1f} MWh of clean energy that would go to waste',
              strftime(opens, '%a %-d %b %H:%M'), strftime(closes, '%a %-d %b %H:%M'), round(free_mwh, 1)) AS headline,
       format('Make room in the battery before {}, then discharge it into the next evening peak.',
              strftime(opens, '%H:%M on %A')) AS next_step
FROM windows
