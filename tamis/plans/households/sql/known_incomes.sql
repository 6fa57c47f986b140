SELECT *, revenu_mensuel_fcfa AS income FROM household_clean WHERE income IS NOT NULL
