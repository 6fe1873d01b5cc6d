-- uses: chosen_report_lines
SELECT region, report_date, timestamp AS interval_start,
       numbers['Solar'] AS solar_mw, numbers['Wind'] AS wind_mw, numbers['Geothermal'] AS geothermal_mw,
       numbers['Biomass'] AS biomass_mw, numbers['Biogas'] AS biogas_mw, numbers['Small Hydro'] AS small_hydro_mw,
       numbers['Coal'] AS coal_mw, numbers['Nuclear'] AS nuclear_mw, numbers['Natural Gas'] AS natural_gas_mw,
       numbers['Large Hydro'] AS large_hydro_mw, numbers['Batteries'] AS batteries_mw,
       numbers['Imports'] AS imports_mw, numbers['Other'] AS other_mw
FROM chosen_report_lines
WHERE feed = 'fuel_mix'
