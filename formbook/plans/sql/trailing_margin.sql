SELECT game_id, side, team, prior_pdpg FROM {{form_log}}
