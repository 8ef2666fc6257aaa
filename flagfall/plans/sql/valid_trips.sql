SELECT * EXCLUDE (plausible) FROM judged WHERE plausible
