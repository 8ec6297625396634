SELECT DISTINCT season FROM games WHERE game_type = 'REG' ORDER BY season DESC LIMIT 2
