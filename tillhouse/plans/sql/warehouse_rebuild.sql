SELECT * FROM {v_monthly_kpis over least_staged_versions}
