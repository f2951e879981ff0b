{{template_scores}}
